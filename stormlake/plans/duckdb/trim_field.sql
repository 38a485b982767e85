-- The raw and space-stripped status field of each line.
WITH p AS (SELECT source_file, line_no, string_split(value, ',') AS f FROM track_lines)
SELECT source_file, line_no, f[4] AS raw, trim(f[4], ' ') AS stripped FROM p
