SELECT CASE grouping(y, m) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS level,
  y::INT AS year, m::INT AS month, count(*)::BIGINT AS orders, sum(amount)::DECIMAL(28,2) AS revenue
FROM (SELECT year(order_date) AS y, month(order_date) AS m, amount FROM {{clean_orders}})
GROUP BY ROLLUP (y, m)
