-- Landed imagery files paired with the listed object of the same base name.
SELECT regexp_extract(f.path, '[^/]*$') AS filename, f.length AS landed_bytes, l.size_bytes AS listed_bytes,
       f.length = l.size_bytes AS size_matches
FROM raster_files f JOIN ({{object_latest_listing}}) l
  ON l.object_key LIKE '%/' || regexp_extract(f.path, '[^/]*$') AND regexp_extract(f.path, '[^/]*$') <> ''
WHERE regexp_matches(f.path, '^raw/imagery/[^/]*$')
