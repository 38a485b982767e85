-- Record lines with date, latitude, longitude and wind present.
SELECT * FROM ({{track_line_parse}}) t
WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND max_wind_knots IS NOT NULL
