-- Named fields of every record line.
SELECT * FROM ({{track_line_parse}}) t
