WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM order_feed)
SELECT c AS column_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE v = '')::BIGINT AS empties, count(*) FILTER (WHERE v = 'N/A')::BIGINT AS na
FROM (
  SELECT unnest(['order_id','customer_id','amount','status','created_at','updated_at','channel']) AS c,
         unnest([order_id, customer_id, amount, status, created_at, updated_at, channel]) AS v FROM l
) GROUP BY c
