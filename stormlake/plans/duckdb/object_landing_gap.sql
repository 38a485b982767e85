-- Imagery objects with no landed file of the same base name.
SELECT object_key, size_bytes, last_modified
FROM ({{object_latest_listing}}) l
WHERE starts_with(object_key, 'CMIP-FD/') AND NOT object_key LIKE '%/'
  AND regexp_extract(object_key, '[^/]*$') NOT IN (
    SELECT regexp_extract(path, '[^/]*$') FROM raster_files WHERE regexp_matches(path, '^raw/imagery/[^/]*$'))
