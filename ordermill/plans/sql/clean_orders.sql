-- Typed clean side of a whole-feed load.
SELECT order_id, customer_id,
  CAST(trim(replace(amount, ',', '')) AS DECIMAL(18,2)) AS amount, status,
  strptime(regexp_replace(created_at, '[ \t\n\v\f\r]+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') AS created_at,
  strptime(regexp_replace(updated_at, '[ \t\n\v\f\r]+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') AS updated_at,
  channel,
  CAST(strptime(regexp_replace(created_at, '[ \t\n\v\f\r]+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
FROM {{validate_feed_rows}} WHERE NOT is_dirty
