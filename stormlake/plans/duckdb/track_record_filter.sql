-- Lines that start with eight ASCII digits.
SELECT source_file, line_no, value FROM track_lines WHERE regexp_matches(value, '^[0-9]{8}')
