SELECT file_name, line_no, column_name FROM (
  SELECT file_name, line_no, unnest(list_filter([
    CASE WHEN order_id IS NULL OR order_id IN ('', 'N/A') THEN 'order_id' END,
    CASE WHEN customer_id IS NULL OR customer_id IN ('', 'N/A') THEN 'customer_id' END,
    CASE WHEN amount IS NULL OR amount IN ('', 'N/A') THEN 'amount' END], lambda x: x IS NOT NULL)) AS column_name
  FROM (SELECT DISTINCT ON (file_name, line_no) * FROM order_feed)
)
