-- Delivered lines with one value each: the one that landed first, of those the least.
SELECT source_file, line_no, value
FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at, value) AS place FROM track_lines)
WHERE place = 1
