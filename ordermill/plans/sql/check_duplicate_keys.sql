SELECT order_id, updated_at, count(*)::BIGINT AS n FROM order_feed GROUP BY order_id, updated_at HAVING count(*) > 1
