-- Storm times on two or more lines of one file, over every file revision.
WITH l AS ({{settled_lines}}),
p AS (SELECT source_file, line_no, value, string_split(value, ',') AS f FROM l),
h AS (SELECT source_file, line_no, trim(f[1], ' ') AS storm_id FROM p
      WHERE regexp_matches(trim(f[1], ' '), '^[A-Za-z]{2}[0-9]{6}$')),
x AS (SELECT source_file, line_no, trim(f[1], ' ') AS date, trim(f[2], ' ') AS time, trim(f[4], ' ') AS status,
             trim(f[5], ' ') AS latitude, trim(f[6], ' ') AS longitude,
             TRY_CAST(NULLIF(regexp_extract(f[7], '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS w,
             TRY_CAST(NULLIF(regexp_extract(f[8], '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS pr,
             (SELECT max(h.line_no) FROM h WHERE h.source_file = p.source_file AND h.line_no < p.line_no) AS hl
      FROM p WHERE regexp_matches(value, '^[0-9]{8}')),
v AS (SELECT x.source_file, x.line_no, h.storm_id, status,
             CASE WHEN regexp_matches(date, '^[0-9]{8}$') AND regexp_matches(time, '^[0-9]{4}$')
                  THEN try_strptime(date || time, '%Y%m%d%H%M') END AS obs_time,
             CASE WHEN regexp_matches(latitude, '^[0-9]+(\.[0-9]+)?[NS]$')
                  THEN CAST(regexp_extract(latitude, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) * (CASE WHEN latitude LIKE '%N' THEN 1 ELSE -1 END) END AS lat,
             CASE WHEN regexp_matches(longitude, '^[0-9]+(\.[0-9]+)?[EW]$')
                  THEN CAST(regexp_extract(longitude, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) * (CASE WHEN longitude LIKE '%E' THEN 1 ELSE -1 END) END AS lon,
             w, CASE WHEN pr = -999 THEN NULL ELSE pr END AS pr
      FROM x JOIN h ON h.source_file = x.source_file AND h.line_no = x.hl
      WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND w IS NOT NULL AND w > -99 AND status <> '')
SELECT source_file, storm_id, obs_time, COUNT(DISTINCT line_no) AS line_count,
       COUNT(DISTINCT (status, lat, lon, w, pr)) > 1 AS values_differ
FROM v WHERE obs_time IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT line_no) >= 2
