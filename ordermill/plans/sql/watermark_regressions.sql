WITH v AS (
  SELECT run_id, feed, kind, try_strptime(regexp_replace(watermark, '[ \t\n\v\f\r]+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') AS wm
  FROM load_runs WHERE finished_at IS NOT NULL
    AND regexp_full_match(watermark, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ \t\n\v\f\r]+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
    AND left(watermark, 4) <> '0000'
), p AS (SELECT *, lag(run_id) OVER w AS prev_run_id, lag(wm) OVER w AS prev_watermark
         FROM v WHERE wm IS NOT NULL WINDOW w AS (PARTITION BY feed ORDER BY run_id))
SELECT run_id, feed, kind, wm AS watermark, prev_run_id, prev_watermark,
  date_diff('second', wm, prev_watermark)::BIGINT AS lowered_seconds
FROM p WHERE prev_watermark > wm
