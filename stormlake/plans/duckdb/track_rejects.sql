-- Non-header lines dropped from the track table, with the first failing rule.
WITH p AS (SELECT source_file, line_no, value, string_split(value, ',') AS f FROM track_lines),
q AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(f[7], '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS w
      FROM p WHERE NOT coalesce(regexp_matches(trim(f[1], ' '), '^[A-Za-z]{2}[0-9]{6}$'), false)),
r AS (SELECT source_file, line_no, value,
        CASE WHEN NOT regexp_matches(value, '^[0-9]{8}') THEN 'not_record'
             WHEN len(f) < 7 THEN 'short_line'
             WHEN w IS NULL THEN 'bad_wind'
             WHEN w <= -99 THEN 'wind_sentinel'
             WHEN trim(f[4], ' ') = '' THEN 'blank_status' END AS reason
      FROM q)
SELECT * FROM r WHERE reason IS NOT NULL
