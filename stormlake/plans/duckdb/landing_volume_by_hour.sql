-- Landed rows and distinct files per whole UTC hour of landing time.
SELECT date_trunc('hour', landed_at) AS window_start, date_trunc('hour', landed_at) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS line_count, COUNT(DISTINCT source_file) AS file_count
FROM track_lines GROUP BY 1, 2
