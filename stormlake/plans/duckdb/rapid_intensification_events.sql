-- Fixes whose wind rose by 30 knots or more over exactly 24 hours.
WITH o AS ({{storm_observations}})
SELECT a.storm_id, a.obs_time, b.max_wind_knots AS wind_before, a.max_wind_knots AS wind_after,
       a.max_wind_knots - b.max_wind_knots AS increase
FROM o a JOIN o b ON a.storm_id = b.storm_id AND b.obs_time = a.obs_time - INTERVAL 24 HOUR
WHERE a.max_wind_knots - b.max_wind_knots >= 30
