SELECT date_trunc('month', attempted_at)::DATE AS month, method, count(*)::BIGINT AS attempts,
  count(*) FILTER (WHERE status = 'succeeded')::BIGINT AS succeeded,
  coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0)::DECIMAL(28,2) AS captured,
  count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
  count(*) FILTER (WHERE status = 'failed')::DOUBLE / count(*) AS failure_rate
FROM payments GROUP BY ALL
