WITH causes AS (
  SELECT run_id, 'crashed' AS cause FROM load_runs WHERE finished_at IS NULL
  UNION ALL SELECT run_id, flag FROM {{monitor_row_growth}} WHERE flag IN ('stalled', 'spike')
  UNION ALL SELECT run_id, flag FROM {{monitor_dirty_ratio}} WHERE flag = 'rising'
), judged AS (
  SELECT feed, run_id, started_at, run_id IN (SELECT run_id FROM causes) AS bad,
    row_number() OVER (PARTITION BY feed ORDER BY run_id) AS place, lead(started_at) OVER (PARTITION BY feed ORDER BY run_id) AS next_start
  FROM load_runs
), islands AS (
  SELECT *, place - row_number() OVER (PARTITION BY feed ORDER BY run_id) AS island FROM judged WHERE bad
)
SELECT i.feed, min(i.run_id) AS first_run_id, max(i.run_id) AS last_run_id, count(DISTINCT i.run_id) AS runs,
  min_by(i.started_at, i.run_id) AS started_at,
  max(i.next_start) FILTER (WHERE i.run_id = (SELECT max(j.run_id) FROM islands j WHERE j.feed = i.feed AND j.island = i.island)) AS resolved_at,
  list_sort(list_distinct(list(c.cause))) AS causes
FROM islands i JOIN causes c USING (run_id) GROUP BY i.feed, i.island
