SELECT order_id, first_seen_at, paid_at, date_diff('second', first_seen_at, paid_at)::BIGINT AS seconds_to_pay,
  before::INT AS versions_before_paid
FROM (
  SELECT order_id, min(changed_at) FILTER (WHERE version_no = 1) AS first_seen_at,
    min(changed_at) FILTER (WHERE status = 'paid') AS paid_at,
    count(*) FILTER (WHERE changed_at < p) AS before
  FROM (SELECT *, min(changed_at) FILTER (WHERE status = 'paid') OVER (PARTITION BY order_id) AS p FROM {{order_version_history}})
  GROUP BY order_id
) WHERE paid_at IS NOT NULL
