-- Per file: lines landing more than a day after the file began to land.
WITH pl AS (SELECT source_file, line_no, min(landed_at) AS line_landed, COUNT(*) AS n FROM track_lines GROUP BY 1, 2),
pf AS (SELECT source_file, min(line_landed) AS first_landed FROM pl GROUP BY 1)
SELECT pl.source_file, pf.first_landed, COUNT(*) AS total_lines,
       COUNT(*) FILTER (WHERE epoch(line_landed - first_landed) / 3600.0 > 24) AS late_lines,
       max(epoch(line_landed - first_landed) / 3600.0) AS max_delay_hours, SUM(n - 1) AS redelivered_rows
FROM pl JOIN pf USING (source_file) GROUP BY 1, 2
