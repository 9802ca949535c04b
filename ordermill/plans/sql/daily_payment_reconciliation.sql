WITH c AS (SELECT order_id, coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0) AS captured FROM payments GROUP BY order_id)
SELECT o.order_date, count(*)::BIGINT AS paid_orders, sum(o.amount)::DECIMAL(28,2) AS paid_revenue,
  coalesce(sum(c.captured), 0)::DECIMAL(28,2) AS captured,
  (coalesce(sum(c.captured), 0) - sum(o.amount))::DECIMAL(29,2) AS difference
FROM {{clean_orders}} o LEFT JOIN c USING (order_id) WHERE o.status = 'paid' GROUP BY o.order_date
