WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY ingested_at DESC,
      source DESC NULLS LAST, province_code DESC NULLS LAST, segment DESC NULLS LAST, email DESC NULLS LAST,
      phone DESC NULLS LAST, full_name DESC NULLS LAST) AS rn
    FROM customer_updates
  ) WHERE rn = 1
), flagged AS (
  SELECT *, row_number() OVER w = 1 OR NOT (
      full_name IS NOT DISTINCT FROM lag(full_name) OVER w AND email IS NOT DISTINCT FROM lag(email) OVER w
      AND phone IS NOT DISTINCT FROM lag(phone) OVER w AND province_code IS NOT DISTINCT FROM lag(province_code) OVER w
      AND segment IS NOT DISTINCT FROM lag(segment) OVER w) AS keep
  FROM one WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
)
SELECT customer_id, full_name, email, phone, province_code, segment, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
  lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM flagged WHERE keep
