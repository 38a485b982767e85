-- Per basin and season: storm, hurricane and major counts and total ACE.
WITH s AS (SELECT storm_id, max(max_wind_knots) AS peak_wind,
                  coalesce(SUM(CAST(max_wind_knots AS DOUBLE) * max_wind_knots / 10000.0) FILTER (
                    WHERE hour(obs_time) IN (0, 6, 12, 18) AND minute(obs_time) = 0 AND second(obs_time) = 0
                      AND status IN ('TS', 'SS', 'HU') AND max_wind_knots >= 35), 0.0) AS ace
           FROM ({{storm_observations}}) o GROUP BY storm_id)
SELECT substr(storm_id, 1, 2) AS basin, CAST(substr(storm_id, 5, 4) AS INTEGER) AS season,
       COUNT(*) AS storm_count, COUNT(*) FILTER (WHERE peak_wind >= 64) AS hurricane_count,
       COUNT(*) FILTER (WHERE peak_wind >= 96) AS major_count, SUM(ace) AS ace
FROM s GROUP BY 1, 2
