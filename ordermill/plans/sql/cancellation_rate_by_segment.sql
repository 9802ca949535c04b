SELECT p.segment, count(*)::BIGINT AS orders, count(*) FILTER (WHERE o.status = 'cancelled')::BIGINT AS cancelled,
  count(*) FILTER (WHERE o.status = 'cancelled')::DOUBLE / count(*) AS cancel_rate
FROM {{clean_orders}} o LEFT JOIN {{customer_dim_scd1}} p USING (customer_id) GROUP BY p.segment
