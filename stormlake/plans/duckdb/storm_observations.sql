-- Fix table: each storm's fixes from its newest file revision (ties: greatest file name).
SELECT storm_id, storm_name, source_file, obs_time, record_id, status, lat_deg, lon_deg, max_wind_knots, pressure_mb, category
FROM ({{file_fixes}}) f
WHERE source_file = (SELECT arg_max(g.source_file, coalesce(g.revision, '') || '|' || g.source_file)
                     FROM ({{file_fixes}}) g WHERE g.storm_id = f.storm_id)
