-- Fixes, storms and mean wind per calendar month and status.
SELECT CAST(month(obs_time) AS INTEGER) AS month, status, COUNT(*) AS fix_count, COUNT(DISTINCT storm_id) AS storm_count,
       avg(CAST(max_wind_knots AS DOUBLE)) AS mean_wind
FROM ({{storm_observations}}) o GROUP BY 1, 2
