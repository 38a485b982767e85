-- Base names held by two or more paths, and how many distinct contents they carry.
SELECT regexp_extract(path, '[^/]*$') AS basename, COUNT(DISTINCT path) AS path_count, COUNT(DISTINCT content) AS distinct_contents
FROM raster_files GROUP BY 1 HAVING COUNT(DISTINCT path) >= 2
