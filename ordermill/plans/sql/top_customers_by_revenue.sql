SELECT * FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, customer_id)::INT AS rank, customer_id, orders, revenue
  FROM {{customer_lifetime_revenue}}
) WHERE rank <= 100
