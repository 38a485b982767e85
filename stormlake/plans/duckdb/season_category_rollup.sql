-- Storm counts by basin, season and peak category with rollup subtotals.
SELECT basin, season, peak_category,
       CAST(CASE grouping(basin, season, peak_category) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       COUNT(*) AS storm_count
FROM (SELECT substr(storm_id, 1, 2) AS basin, CAST(substr(storm_id, 5, 4) AS INTEGER) AS season, peak_category
      FROM ({{storm_summary}}) s) t
GROUP BY ROLLUP (basin, season, peak_category)
