SELECT provider_ref, count(*)::BIGINT AS n, list_sort(list(payment_id)) AS payment_ids, count(DISTINCT order_id)::BIGINT AS orders
FROM payments WHERE provider_ref IS NOT NULL GROUP BY provider_ref HAVING count(*) > 1
