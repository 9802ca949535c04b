SELECT customer_id, count(*)::BIGINT AS orders, sum(amount)::DECIMAL(28,2) AS revenue,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM {{clean_orders}} GROUP BY customer_id
