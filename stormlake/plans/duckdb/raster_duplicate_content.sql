-- Non-empty files whose bytes equal another non-empty file's.
WITH f AS (SELECT path, content FROM raster_files WHERE length > 0),
g AS (SELECT content, COUNT(*) AS group_size, min(path) AS group_first FROM f GROUP BY content HAVING COUNT(*) >= 2)
SELECT f.path, g.group_first, g.group_size FROM f JOIN g ON f.content = g.content
