-- Strongest storm per basin and season.
SELECT substr(storm_id, 1, 2) AS basin, CAST(substr(storm_id, 5, 4) AS INTEGER) AS season, storm_id, storm_name, peak_wind, min_pressure
FROM ({{storm_summary}}) s
QUALIFY row_number() OVER (PARTITION BY substr(storm_id, 1, 2), substr(storm_id, 5, 4)
                           ORDER BY peak_wind DESC, min_pressure ASC NULLS LAST, storm_id) = 1
