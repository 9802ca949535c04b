-- Bad-cursor lines and dirty latest versions, with reasons.
SELECT file_name, line_no, order_id, customer_id, amount, status, created_at, updated_at, channel, ['bad_cursor'] AS reasons
FROM {{feed_cursor}} WHERE cursor IS NULL
UNION ALL
SELECT file_name, line_no, order_id, customer_id, amount, status, created_at, updated_at, channel, reasons
FROM {{validate_feed_rows}} WHERE is_dirty
