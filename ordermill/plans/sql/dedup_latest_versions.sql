-- Latest valid version per order_id; equal cursors go to the first line in file order.
SELECT order_id, customer_id, amount, status, created_at, updated_at, channel, file_name, line_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY cursor DESC, file_name, line_no) AS rn
  FROM {{feed_cursor}} WHERE cursor IS NOT NULL
) WHERE rn = 1
