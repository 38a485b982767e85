-- First fix of every storm and its 5-degree cell.
SELECT storm_id, obs_time AS genesis_time, lat_deg, lon_deg, status, max_wind_knots,
       floor(lat_deg / 5) * 5.0 AS cell_lat, floor(lon_deg / 5) * 5.0 AS cell_lon
FROM ({{storm_observations}}) o
QUALIFY row_number() OVER (PARTITION BY storm_id ORDER BY obs_time) = 1
