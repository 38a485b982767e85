-- Observation count and wind range per (status, category).
SELECT status, category, COUNT(*) AS record_count, MIN(max_wind_knots) AS min_wind, MAX(max_wind_knots) AS max_wind
FROM ({{track_observations}}) o GROUP BY status, category
