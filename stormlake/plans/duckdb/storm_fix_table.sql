-- The stored fix table read back.
SELECT * FROM ({{storm_observations}}) t
