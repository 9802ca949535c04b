SELECT o.order_id, o.customer_id, o.order_date, o.amount, h.province_code, h.segment
FROM {{clean_orders}} o LEFT JOIN {{customer_dim_scd2}} h
  ON h.customer_id = o.customer_id AND h.valid_from <= o.created_at AND (h.valid_to IS NULL OR h.valid_to > o.created_at)
