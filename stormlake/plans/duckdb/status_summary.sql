-- Observation count and peak wind per status, strongest status first.
SELECT status, COUNT(*) AS record_count, MAX(max_wind_knots) AS max_wind
FROM ({{track_observations}}) o
GROUP BY status ORDER BY max_wind DESC, status
