-- Status changes between consecutive fixes of a storm.
WITH s AS (SELECT storm_id, status, lag(status) OVER (PARTITION BY storm_id ORDER BY obs_time) AS prev
           FROM ({{storm_observations}}) o)
SELECT prev AS from_status, status AS to_status, COUNT(*) AS transition_count, COUNT(DISTINCT storm_id) AS storm_count
FROM s WHERE prev IS NOT NULL AND prev <> status GROUP BY 1, 2
