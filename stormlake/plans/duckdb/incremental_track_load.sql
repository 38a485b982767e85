-- Keyed track table after every landed line has been loaded once.
WITH one AS (SELECT source_file, line_no, min(value) AS value FROM track_lines GROUP BY 1, 2),
p AS (SELECT source_file, line_no, string_split(value, ',') AS f FROM one WHERE regexp_matches(value, '^[0-9]{8}')),
t AS (SELECT source_file, line_no, trim(f[1], ' ') AS date, trim(f[2], ' ') AS time, trim(f[4], ' ') AS status,
             trim(f[5], ' ') AS latitude, trim(f[6], ' ') AS longitude,
             TRY_CAST(NULLIF(regexp_extract(f[7], '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS max_wind_knots
      FROM p)
SELECT source_file, line_no, date, time, latitude, longitude, max_wind_knots, status,
       CASE WHEN max_wind_knots >= 137 THEN 'Cat_5' WHEN max_wind_knots >= 113 THEN 'Cat_4'
            WHEN max_wind_knots >= 96 THEN 'Cat_3' WHEN max_wind_knots >= 83 THEN 'Cat_2'
            WHEN max_wind_knots >= 64 THEN 'Cat_1' ELSE 'Non_Hurricane' END AS category
FROM t
WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND max_wind_knots IS NOT NULL AND max_wind_knots > -99 AND status <> ''
