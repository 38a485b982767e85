-- Great-circle step, speed and heading between consecutive fixes of a storm.
WITH o AS (SELECT storm_id, obs_time, lat_deg, lon_deg,
                  lag(obs_time) OVER w AS prev_time, lag(lat_deg) OVER w AS plat, lag(lon_deg) OVER w AS plon
           FROM ({{storm_observations}}) s WINDOW w AS (PARTITION BY storm_id ORDER BY obs_time)),
d AS (SELECT *, epoch(obs_time - prev_time) / 3600.0 AS hours,
             2 * 6371.0 * asin(sqrt(least(greatest(
               pow(sin(radians(lat_deg - plat) / 2), 2)
               + cos(radians(plat)) * cos(radians(lat_deg)) * pow(sin(radians(lon_deg - plon) / 2), 2), 0), 1))) AS distance_km,
             degrees(atan2(sin(radians(lon_deg - plon)) * cos(radians(lat_deg)),
                           cos(radians(plat)) * sin(radians(lat_deg))
                           - sin(radians(plat)) * cos(radians(lat_deg)) * cos(radians(lon_deg - plon)))) AS b
      FROM o WHERE prev_time IS NOT NULL)
SELECT storm_id, obs_time, prev_time, hours, distance_km, distance_km / hours AS speed_kmh,
       CASE WHEN distance_km > 0 THEN CASE WHEN ((b + 360) % 360) >= 360 THEN 0 ELSE (b + 360) % 360 END END AS heading_deg
FROM d
