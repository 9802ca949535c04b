SELECT order_id, customer_id, amount, order_date FROM {{clean_orders}}
WHERE customer_id NOT IN (SELECT customer_id FROM customer_updates)
