SELECT run_id, feed, added, sum(added) OVER (PARTITION BY feed, seg ORDER BY run_id)::BIGINT AS total, avg_prev,
  CASE WHEN kind = 'full' THEN 'backfill' WHEN added = 0 THEN 'stalled'
       WHEN avg_prev IS NOT NULL AND added > 3 * avg_prev THEN 'spike' ELSE 'ok' END AS flag
FROM (SELECT run_id, feed, kind, clean AS added,
        sum(CASE WHEN kind = 'full' THEN 1 ELSE 0 END) OVER (PARTITION BY feed ORDER BY run_id) AS seg,
        avg(clean) OVER (PARTITION BY feed ORDER BY run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)::DOUBLE AS avg_prev
      FROM load_runs WHERE finished_at IS NOT NULL)
