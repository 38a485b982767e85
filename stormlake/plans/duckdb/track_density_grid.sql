-- Fixes and distinct storms per 5-degree cell and calendar month.
SELECT floor(lat_deg / 5) * 5.0 AS cell_lat, floor(lon_deg / 5) * 5.0 AS cell_lon, CAST(month(obs_time) AS INTEGER) AS month,
       COUNT(*) AS fix_count, COUNT(DISTINCT storm_id) AS storm_count, max(max_wind_knots) AS max_wind
FROM ({{storm_observations}}) o WHERE lat_deg IS NOT NULL AND lon_deg IS NOT NULL GROUP BY 1, 2, 3
