SELECT c.run_id, c.feed, c.started_at, EXISTS (
  SELECT 1 FROM load_runs r WHERE r.feed = c.feed AND r.finished_at IS NOT NULL AND r.run_id > c.run_id
    AND CAST(r.started_at AS DATE) = CAST(c.started_at AS DATE)) AS recovered
FROM load_runs c WHERE c.finished_at IS NULL
