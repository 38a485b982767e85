-- Wind and pressure text of each line and its lenient integer.
WITH p AS (SELECT source_file, line_no, string_split(value, ',') AS f FROM track_lines)
SELECT source_file, line_no,
       f[7] AS wind_text, TRY_CAST(NULLIF(regexp_extract(f[7], '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS wind,
       f[8] AS pressure_text, TRY_CAST(NULLIF(regexp_extract(f[8], '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS pressure
FROM p
