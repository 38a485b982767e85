-- Newest listed state of every object key.
SELECT object_key, size_bytes, last_modified, etag, listed_at, times_listed
FROM (SELECT *, COUNT(*) OVER (PARTITION BY object_key) AS times_listed,
             row_number() OVER (PARTITION BY object_key ORDER BY listed_at DESC, last_modified DESC, etag DESC) AS rn
      FROM object_listing) t
WHERE rn = 1
