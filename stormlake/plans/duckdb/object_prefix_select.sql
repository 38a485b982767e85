-- First ten keys under the default prefix.
SELECT * FROM ({{imagery_landing}}) t
