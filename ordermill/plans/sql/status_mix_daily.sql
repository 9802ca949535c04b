SELECT order_date, status, count(*)::BIGINT AS orders, sum(amount)::DECIMAL(28,2) AS amount FROM {{clean_orders}} GROUP BY ALL
