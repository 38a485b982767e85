-- Fix table after merging each basin's newest revision: storms only from those files.
WITH r AS (SELECT source_file, row_number() OVER (PARTITION BY basin ORDER BY revision DESC, source_file DESC) AS rk
           FROM (SELECT DISTINCT source_file,
                   NULLIF(regexp_extract(source_file, '^besttrack_(.+)_r[0-9]{8}', 1), '') AS basin,
                   regexp_extract(source_file, '_r([0-9]{8})', 1) AS revision FROM track_lines) t
           WHERE basin IS NOT NULL AND revision <> ''),
ff AS (SELECT * FROM ({{file_fixes}}) x WHERE source_file IN (SELECT source_file FROM r WHERE rk = 1))
SELECT storm_id, storm_name, source_file, obs_time, record_id, status, lat_deg, lon_deg, max_wind_knots, pressure_mb, category
FROM ff f
WHERE source_file = (SELECT arg_max(g.source_file, coalesce(g.revision, '') || '|' || g.source_file) FROM ff g WHERE g.storm_id = f.storm_id)
