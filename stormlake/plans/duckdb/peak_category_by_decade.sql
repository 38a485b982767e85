-- Storms per formation decade and peak category.
SELECT CAST(floor(start_year / 10) * 10 AS INTEGER) AS decade, peak_category, COUNT(*) AS storm_count
FROM ({{storm_summary}}) s GROUP BY 1, 2
