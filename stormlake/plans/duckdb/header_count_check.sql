-- Storm blocks whose header count differs from the non-blank lines that follow it.
WITH l AS ({{settled_lines}}),
p AS (SELECT source_file, line_no, value, string_split(value, ',') AS f FROM l),
h AS (SELECT source_file, line_no, trim(f[1], ' ') AS storm_id,
             TRY_CAST(NULLIF(regexp_extract(f[3], '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS declared,
             lead(line_no) OVER (PARTITION BY source_file ORDER BY line_no) AS next_header
      FROM p WHERE regexp_matches(trim(f[1], ' '), '^[A-Za-z]{2}[0-9]{6}$')),
c AS (SELECT h.source_file, h.line_no AS header_line_no, h.storm_id, h.declared,
             (SELECT COUNT(DISTINCT p.line_no) FROM p WHERE p.source_file = h.source_file AND p.line_no > h.line_no
                AND (h.next_header IS NULL OR p.line_no < h.next_header)
                AND regexp_replace(p.value, '[ \t\r\n]', '', 'g') <> '') AS actual
      FROM h)
SELECT * FROM c WHERE declared IS NULL OR declared <> actual
