-- Fixes of every file on its own: valid observations attached to the nearest
-- earlier header of their file, one row per (file, storm, time), lowest line wins.
WITH l AS (
  {{settled_lines}}
), p AS (
  SELECT source_file, line_no, value, string_split(value, ',') AS f FROM l
), h AS (
  SELECT source_file, line_no, trim(f[1], ' ') AS storm_id, trim(f[2], ' ') AS storm_name
  FROM p WHERE regexp_matches(trim(f[1], ' '), '^[A-Za-z]{2}[0-9]{6}$')
), x AS (
  SELECT source_file, line_no,
         trim(f[1], ' ') AS date, trim(f[2], ' ') AS time, NULLIF(trim(f[3], ' '), '') AS record_id,
         trim(f[4], ' ') AS status, trim(f[5], ' ') AS latitude, trim(f[6], ' ') AS longitude,
         TRY_CAST(NULLIF(regexp_extract(f[7], '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS max_wind_knots,
         TRY_CAST(NULLIF(regexp_extract(f[8], '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS pressure,
         (SELECT max(h.line_no) FROM h WHERE h.source_file = p.source_file AND h.line_no < p.line_no) AS header_line
  FROM p WHERE regexp_matches(value, '^[0-9]{8}')
), v AS (
  SELECT x.*, h.storm_id, h.storm_name,
         CASE WHEN regexp_matches(date, '^[0-9]{8}$') AND regexp_matches(time, '^[0-9]{4}$')
              THEN try_strptime(date || time, '%Y%m%d%H%M') END AS obs_time
  FROM x JOIN h ON h.source_file = x.source_file AND h.line_no = x.header_line
  WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND max_wind_knots IS NOT NULL AND max_wind_knots > -99 AND status <> ''
), k AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, storm_id, obs_time ORDER BY line_no, value) AS rn
  FROM (SELECT v.*, x2.value FROM v JOIN l x2 ON x2.source_file = v.source_file AND x2.line_no = v.line_no) vv
  WHERE obs_time IS NOT NULL
)
SELECT storm_id, storm_name, source_file, obs_time, record_id, status,
       CASE WHEN regexp_matches(latitude, '^[0-9]+(\.[0-9]+)?[NS]$')
            THEN CAST(regexp_extract(latitude, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) * (CASE WHEN latitude LIKE '%N' THEN 1 ELSE -1 END) END AS lat_deg,
       CASE WHEN regexp_matches(longitude, '^[0-9]+(\.[0-9]+)?[EW]$')
            THEN CAST(regexp_extract(longitude, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) * (CASE WHEN longitude LIKE '%E' THEN 1 ELSE -1 END) END AS lon_deg,
       max_wind_knots, CASE WHEN pressure = -999 THEN NULL ELSE pressure END AS pressure_mb,
       CASE WHEN max_wind_knots >= 137 THEN 'Cat_5' WHEN max_wind_knots >= 113 THEN 'Cat_4'
            WHEN max_wind_knots >= 96 THEN 'Cat_3' WHEN max_wind_knots >= 83 THEN 'Cat_2'
            WHEN max_wind_knots >= 64 THEN 'Cat_1' ELSE 'Non_Hurricane' END AS category,
       NULLIF(regexp_extract(source_file, '_r([0-9]{8})', 1), '') AS revision,
       NULLIF(regexp_extract(source_file, '^besttrack_(.+)_r[0-9]{8}', 1), '') AS basin
FROM k WHERE rn = 1
