-- The stored track table: every kept observation with its category.
SELECT * FROM ({{track_observations}}) o
