-- Hours per storm and wind category, each fix holding until the next.
WITH s AS (SELECT storm_id, category, obs_time, lead(obs_time) OVER (PARTITION BY storm_id ORDER BY obs_time) AS nxt
           FROM ({{storm_observations}}) o)
SELECT storm_id, category, COUNT(*) AS fixes, SUM(epoch(nxt - obs_time) / 3600.0) AS hours
FROM s WHERE nxt IS NOT NULL GROUP BY 1, 2 HAVING SUM(epoch(nxt - obs_time) / 3600.0) > 0
