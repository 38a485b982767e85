-- Fixes outside 00, 06, 12 and 18 UTC on the hour.
SELECT storm_id, obs_time, record_id, status, max_wind_knots
FROM ({{storm_observations}}) o
WHERE NOT (hour(obs_time) IN (0, 6, 12, 18) AND minute(obs_time) = 0 AND second(obs_time) = 0)
