WITH span AS (SELECT feed, min(started_at)::DATE AS lo, max(started_at)::DATE AS hi FROM load_runs GROUP BY feed),
cal AS (SELECT feed, CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS run_date FROM span)
SELECT cal.feed, cal.run_date, EXISTS (SELECT 1 FROM load_runs r WHERE r.feed = cal.feed AND r.finished_at IS NULL
    AND r.started_at::DATE = cal.run_date) AS had_crash
FROM cal WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.feed = cal.feed AND r.finished_at IS NOT NULL
    AND r.started_at::DATE = cal.run_date)
