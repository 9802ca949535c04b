SELECT run_id, feed, dirty, validated, ratio, prev_ratio,
  CASE WHEN ratio > 0.2 AND (prev_ratio IS NULL OR ratio > 2 * prev_ratio) THEN 'rising' ELSE 'ok' END AS flag
FROM (SELECT *, lag(ratio) OVER (PARTITION BY feed ORDER BY run_id) AS prev_ratio FROM (
  SELECT run_id, feed, dirty, validated, CASE WHEN validated <> 0 THEN dirty::DOUBLE / validated END AS ratio
  FROM load_runs WHERE finished_at IS NOT NULL))
