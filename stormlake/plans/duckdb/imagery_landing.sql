-- First ten keys under the default prefix, in binary order.
SELECT object_key, regexp_extract(object_key, '[^/]*$') AS filename, size_bytes
FROM ({{object_latest_listing}}) l
WHERE starts_with(object_key, 'CMIP-FD/2023/240/12/') AND NOT object_key LIKE '%/'
ORDER BY object_key LIMIT 10
