-- Pairs of storms of a basin that were within 1400 km of each other at some time.
WITH f AS (SELECT storm_id, obs_time, lat_deg, lon_deg FROM ({{storm_observations}}) o
           WHERE lat_deg BETWEEN -90 AND 90 AND lon_deg IS NOT NULL),
d AS (SELECT a.storm_id AS storm_a, b.storm_id AS storm_b, a.obs_time,
             2 * 6371.0 * asin(sqrt(least(
               pow(sin(radians(b.lat_deg - a.lat_deg) / 2), 2)
               + cos(radians(a.lat_deg)) * cos(radians(b.lat_deg)) * pow(sin(radians(b.lon_deg - a.lon_deg) / 2), 2), 1))) AS km
      FROM f a JOIN f b ON a.obs_time = b.obs_time AND a.storm_id[1:2] = b.storm_id[1:2] AND a.storm_id < b.storm_id),
m AS (SELECT *, min(km) OVER (PARTITION BY storm_a, storm_b) AS least_km FROM d WHERE km <= 1400)
SELECT storm_a, storm_b, count(*) AS meetings, min(obs_time) AS first_time, max(obs_time) AS last_time,
       min(km) AS closest_km, min(obs_time) FILTER (km <= least_km + 0.001) AS closest_time
FROM m GROUP BY ALL
