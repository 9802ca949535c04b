-- Upload names received twice or more; identical when every receipt has the same content.
SELECT file_name,
       count(*)::BIGINT AS receipts,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       count(DISTINCT content) = 1 AS identical
FROM feed_files
GROUP BY file_name
HAVING count(*) >= 2
