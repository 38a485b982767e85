-- Per status observation count and peak wind over every arriving row.
SELECT status, COUNT(*) AS record_count, MAX(max_wind_knots) AS max_wind
FROM ({{track_observations}}) o GROUP BY status
