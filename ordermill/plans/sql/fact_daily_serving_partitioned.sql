SELECT order_date, count(*) AS count, sum(amount)::DECIMAL(28,2) AS total_amount FROM {{clean_orders}}
WHERE order_date BETWEEN DATE '2026-07-01' AND DATE '2026-12-31' GROUP BY order_date ORDER BY order_date
