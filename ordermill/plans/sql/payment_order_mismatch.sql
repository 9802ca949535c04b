WITH c AS (SELECT order_id, coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0) AS captured,
             bool_or(status = 'succeeded') AS has_capture FROM payments GROUP BY order_id),
j AS (SELECT o.order_id, o.status, o.amount, coalesce(c.captured, 0)::DECIMAL(28,2) AS captured,
        coalesce(c.has_capture, false) AS has, coalesce(o.status = 'paid', false) AS is_paid
      FROM {{clean_orders}} o LEFT JOIN c USING (order_id))
SELECT order_id, status, amount, captured, CASE
  WHEN is_paid AND NOT has THEN 'paid_without_payment'
  WHEN NOT is_paid AND has THEN 'captured_not_paid'
  WHEN is_paid AND has AND captured <> amount THEN 'amount_mismatch' END AS issue
FROM j WHERE (is_paid AND NOT has) OR (NOT is_paid AND has) OR (is_paid AND has AND captured <> amount)
