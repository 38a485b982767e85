-- Record lines with a non-empty status.
SELECT * FROM ({{track_line_parse}}) t WHERE status <> ''
