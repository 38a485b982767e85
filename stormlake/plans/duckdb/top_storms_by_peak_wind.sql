-- Ten strongest storms by peak wind.
SELECT CAST(row_number() OVER (ORDER BY peak_wind DESC, min_pressure ASC NULLS LAST, storm_id) AS INTEGER) AS rank,
       storm_id, storm_name, peak_wind, min_pressure
FROM ({{storm_summary}}) s
ORDER BY rank LIMIT 10
