SELECT file_name, line_no, order_id, cursor FROM {{feed_cursor}}
WHERE cursor > TIMESTAMP '2026-06-30 23:59:59'
