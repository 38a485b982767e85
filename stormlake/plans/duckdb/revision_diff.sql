-- Fixes added, removed or changed between each basin's newest file and the previous one.
WITH r AS (SELECT source_file, basin, row_number() OVER (PARTITION BY basin ORDER BY revision DESC, source_file DESC) AS rk
           FROM (SELECT DISTINCT source_file,
                   NULLIF(regexp_extract(source_file, '^besttrack_(.+)_r[0-9]{8}', 1), '') AS basin,
                   regexp_extract(source_file, '_r([0-9]{8})', 1) AS revision FROM track_lines) t
           WHERE basin IS NOT NULL AND revision <> ''),
ff AS ({{file_fixes}}),
n AS (SELECT ff.* FROM ff JOIN r USING (source_file) WHERE r.rk = 1 AND r.basin IN (SELECT basin FROM r WHERE rk = 2)),
o AS (SELECT ff.* FROM ff JOIN r USING (source_file) WHERE r.rk = 2)
SELECT coalesce(n.basin, o.basin) AS basin, coalesce(n.storm_id, o.storm_id) AS storm_id, coalesce(n.obs_time, o.obs_time) AS obs_time,
       CASE WHEN o.storm_id IS NULL THEN 'added' WHEN n.storm_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.max_wind_knots AS old_wind, n.max_wind_knots AS new_wind
FROM n FULL JOIN o ON n.basin = o.basin AND n.storm_id = o.storm_id AND n.obs_time = o.obs_time
WHERE o.storm_id IS NULL OR n.storm_id IS NULL
   OR n.status IS DISTINCT FROM o.status OR n.lat_deg IS DISTINCT FROM o.lat_deg OR n.lon_deg IS DISTINCT FROM o.lon_deg
   OR n.max_wind_knots IS DISTINCT FROM o.max_wind_knots OR n.pressure_mb IS DISTINCT FROM o.pressure_mb
