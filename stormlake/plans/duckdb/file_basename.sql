-- Each raster path and its last segment.
SELECT path, regexp_extract(path, '[^/]*$') AS filename FROM raster_files
