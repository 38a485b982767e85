-- Named, unvalidated fields of every record line.
WITH p AS (SELECT source_file, line_no, value, string_split(value, ',') AS f FROM track_lines
           WHERE regexp_matches(value, '^[0-9]{8}'))
SELECT source_file, line_no, trim(f[1], ' ') AS date, trim(f[2], ' ') AS time, trim(f[3], ' ') AS record_id,
       trim(f[4], ' ') AS status, trim(f[5], ' ') AS latitude, trim(f[6], ' ') AS longitude,
       TRY_CAST(NULLIF(regexp_extract(f[7], '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS max_wind_knots,
       CAST(len(f) AS INTEGER) AS field_count
FROM p
