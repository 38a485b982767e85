-- The track table as written and read back.
SELECT * FROM ({{track_features}}) t
