WITH d AS ({{daily_revenue_summary}}),
cal AS (SELECT CAST(unnest(generate_series(min(order_date)::TIMESTAMP, max(order_date)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS order_date FROM d),
f AS (SELECT cal.order_date, coalesce(d.count, 0)::BIGINT AS day_orders, coalesce(d.total_amount, 0)::DECIMAL(28,2) AS day_amount
      FROM cal LEFT JOIN d USING (order_date))
SELECT order_date, day_orders, day_amount,
  sum(day_orders) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS orders_7d,
  sum(day_amount) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::DECIMAL(38,2) AS amount_7d
FROM f
