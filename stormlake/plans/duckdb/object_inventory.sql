-- Objects and bytes per product and scan hour.
SELECT regexp_extract(object_key, '^([^/]+)/', 1) AS product,
       CAST(regexp_extract(object_key, '^[^/]+/([0-9]{4})/', 1) AS INTEGER) AS year,
       CAST(regexp_extract(object_key, '^[^/]+/[0-9]{4}/([0-9]{3})/', 1) AS INTEGER) AS day_of_year,
       CAST(regexp_extract(object_key, '^[^/]+/[0-9]{4}/[0-9]{3}/([0-9]{2})/', 1) AS INTEGER) AS hour,
       COUNT(*) AS object_count, SUM(size_bytes) AS total_bytes
FROM ({{object_latest_listing}}) l
WHERE NOT object_key LIKE '%/' AND regexp_matches(object_key, '^[^/]+/[0-9]{4}/[0-9]{3}/[0-9]{2}/[^/]+$')
GROUP BY 1, 2, 3, 4
