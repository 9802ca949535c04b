SELECT order_date, count(*)::BIGINT AS count, sum(amount)::DECIMAL(28,2) AS total_amount
FROM {{clean_orders}} GROUP BY order_date ORDER BY order_date
