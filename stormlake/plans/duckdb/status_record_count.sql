-- Observations per status.
SELECT status, COUNT(*) AS record_count FROM ({{track_observations}}) o GROUP BY status
