-- Record lines whose wind is above the -99 sentinel.
SELECT * FROM ({{track_line_parse}}) t WHERE max_wind_knots > -99
