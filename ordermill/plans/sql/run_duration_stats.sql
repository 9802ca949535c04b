SELECT feed, count(*)::BIGINT AS runs, count(finished_at)::BIGINT AS committed, (count(*) - count(finished_at))::BIGINT AS crashed,
  median(date_diff('second', started_at, finished_at))::DOUBLE AS median_seconds,
  max(date_diff('second', started_at, finished_at))::BIGINT AS max_seconds,
  coalesce(sum(validated) FILTER (WHERE finished_at IS NOT NULL), 0)::BIGINT AS rows_validated
FROM load_runs GROUP BY feed
