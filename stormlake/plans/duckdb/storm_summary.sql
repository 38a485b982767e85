-- One summary row per storm.
SELECT storm_id, arg_min(storm_name, obs_time) AS storm_name, CAST(year(min(obs_time)) AS INTEGER) AS start_year,
       COUNT(*) AS fix_count, min(obs_time) AS first_time, max(obs_time) AS last_time,
       epoch(max(obs_time) - min(obs_time)) / 3600.0 AS duration_hours,
       max(max_wind_knots) AS peak_wind, min(pressure_mb) AS min_pressure,
       CASE WHEN max(max_wind_knots) >= 137 THEN 'Cat_5' WHEN max(max_wind_knots) >= 113 THEN 'Cat_4'
            WHEN max(max_wind_knots) >= 96 THEN 'Cat_3' WHEN max(max_wind_knots) >= 83 THEN 'Cat_2'
            WHEN max(max_wind_knots) >= 64 THEN 'Cat_1' ELSE 'Non_Hurricane' END AS peak_category
FROM ({{storm_observations}}) o GROUP BY storm_id
