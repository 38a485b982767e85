-- Peak wind per status.
SELECT status, MAX(max_wind_knots) AS max_wind FROM ({{track_observations}}) o GROUP BY status
