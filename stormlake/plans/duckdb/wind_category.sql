-- Every readable wind of a record line with its category.
WITH p AS (SELECT source_file, line_no, string_split(value, ',') AS f FROM track_lines WHERE regexp_matches(value, '^[0-9]{8}')),
w AS (SELECT source_file, line_no, TRY_CAST(NULLIF(regexp_extract(f[7], '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS max_wind_knots FROM p)
SELECT source_file, line_no, max_wind_knots,
       CASE WHEN max_wind_knots >= 137 THEN 'Cat_5' WHEN max_wind_knots >= 113 THEN 'Cat_4'
            WHEN max_wind_knots >= 96 THEN 'Cat_3' WHEN max_wind_knots >= 83 THEN 'Cat_2'
            WHEN max_wind_knots >= 64 THEN 'Cat_1' ELSE 'Non_Hurricane' END AS category
FROM w WHERE max_wind_knots IS NOT NULL
