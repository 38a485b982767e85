-- Accumulated cyclone energy per storm from qualifying synoptic fixes.
SELECT storm_id,
       COUNT(*) FILTER (WHERE q) AS qualifying_fixes,
       coalesce(SUM(CAST(max_wind_knots AS DOUBLE) * max_wind_knots / 10000.0) FILTER (WHERE q), 0.0) AS ace
FROM (SELECT *, (hour(obs_time) IN (0, 6, 12, 18) AND minute(obs_time) = 0 AND second(obs_time) = 0
                 AND status IN ('TS', 'SS', 'HU') AND max_wind_knots >= 35) AS q
      FROM ({{storm_observations}}) o) s
GROUP BY storm_id
