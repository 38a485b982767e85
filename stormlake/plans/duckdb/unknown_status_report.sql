-- Statuses outside the documented codes, with a flag for case variants.
SELECT status, COUNT(*) AS record_count,
       bool_or(upper(status) IN (SELECT upper(code) FROM status_codes)) AS case_variant
FROM ({{track_observations}}) o
WHERE status NOT IN (SELECT code FROM status_codes)
GROUP BY status
