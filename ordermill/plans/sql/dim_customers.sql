SELECT DISTINCT customer_id FROM {{clean_orders}}
