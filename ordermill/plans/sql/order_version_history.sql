SELECT order_id,
  row_number() OVER (PARTITION BY order_id ORDER BY cursor, file_name, line_no)::INT AS version_no,
  file_name, line_no, status, cursor AS changed_at,
  lag(status) OVER (PARTITION BY order_id ORDER BY cursor, file_name, line_no) AS prev_status,
  row_number() OVER (PARTITION BY order_id ORDER BY cursor DESC, file_name, line_no) = 1 AS is_latest
FROM {{feed_cursor}} WHERE cursor IS NOT NULL
