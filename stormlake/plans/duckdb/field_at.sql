-- Fields 0 to 7 of each line, stripped of spaces; NULL past the end.
WITH p AS (SELECT source_file, line_no, string_split(value, ',') AS f FROM track_lines)
SELECT source_file, line_no, trim(f[1], ' ') AS field_0, trim(f[2], ' ') AS field_1, trim(f[3], ' ') AS field_2,
       trim(f[4], ' ') AS field_3, trim(f[5], ' ') AS field_4, trim(f[6], ' ') AS field_5,
       trim(f[7], ' ') AS field_6, trim(f[8], ' ') AS field_7
FROM p
