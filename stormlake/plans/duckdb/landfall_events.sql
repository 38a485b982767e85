-- Landfall fixes numbered per storm by time.
SELECT storm_id, obs_time, CAST(row_number() OVER (PARTITION BY storm_id ORDER BY obs_time) AS INTEGER) AS landfall_no,
       lat_deg, lon_deg, max_wind_knots, pressure_mb, category
FROM ({{storm_observations}}) o WHERE record_id = 'L'
