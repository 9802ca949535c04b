SELECT pr.province_code, p.segment, sum(o.amount)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS orders,
  count(DISTINCT o.customer_id)::BIGINT AS customers
FROM {{clean_orders}} o LEFT JOIN {{customer_dim_scd1}} p USING (customer_id)
LEFT JOIN provinces pr ON pr.province_code = upper(trim(p.province_code))
GROUP BY pr.province_code, p.segment
