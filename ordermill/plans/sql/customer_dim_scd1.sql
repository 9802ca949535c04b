SELECT customer_id, full_name, email, phone, province_code, segment, updated_at, ingested_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, ingested_at DESC,
    source DESC NULLS LAST, province_code DESC NULLS LAST, segment DESC NULLS LAST, email DESC NULLS LAST,
    phone DESC NULLS LAST, full_name DESC NULLS LAST) AS rn
  FROM customer_updates
) WHERE rn = 1
