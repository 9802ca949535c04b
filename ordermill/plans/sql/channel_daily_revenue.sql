SELECT order_date, channel, count(*)::BIGINT AS orders, sum(amount)::DECIMAL(28,2) AS revenue FROM {{clean_orders}} GROUP BY ALL
