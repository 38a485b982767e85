-- Every downloaded object: attempts, outcome, and the bytes that land under its base name.
WITH latest AS (
  SELECT object_key, arg_max(size_bytes, (listed_at, last_modified, etag)) AS size_bytes FROM object_listing GROUP BY 1
), a AS (
  SELECT d.object_key, d.fetched_at, d.content, octet_length(d.content) = l.size_bytes AS whole
  FROM object_downloads d LEFT JOIN latest l USING (object_key) WHERE d.object_key NOT LIKE '%/'
), k AS (
  SELECT object_key, string_split(object_key, '/')[-1] AS filename, COUNT(*) AS attempts,
         arg_max(content, fetched_at) FILTER (WHERE whole) AS content
  FROM a GROUP BY 1, 2
), o AS (
  SELECT *, CASE WHEN content IS NULL THEN 'incomplete'
                 WHEN object_key = max(object_key) FILTER (WHERE content IS NOT NULL) OVER (PARTITION BY filename) THEN 'landed'
                 ELSE 'overwritten' END AS outcome
  FROM k
)
SELECT object_key, filename, attempts, outcome,
       CASE WHEN outcome = 'landed' THEN octet_length(content) END AS landed_bytes,
       CASE WHEN outcome = 'landed' THEN sha256(content) END AS sha256
FROM o
