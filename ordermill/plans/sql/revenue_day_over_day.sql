WITH d AS ({{daily_revenue_summary}})
SELECT a.order_date, a.total_amount, b.total_amount AS prev_amount,
  (a.total_amount - b.total_amount)::DECIMAL(29,2) AS change,
  CASE WHEN b.total_amount <> 0 THEN (a.total_amount - b.total_amount)::DOUBLE / b.total_amount::DOUBLE END AS change_ratio
FROM d a LEFT JOIN d b ON b.order_date = a.order_date - INTERVAL 1 DAY
