WITH v AS (
  SELECT *, CAST(strptime(regexp_extract(file_name, '_([0-9]{8})(_|\.)', 1), '%Y%m%d') AS DATE) AS delivery_date
  FROM {{feed_cursor}} WHERE cursor IS NOT NULL
), d AS (
  SELECT delivery_date, max(max(cursor)) OVER (ORDER BY delivery_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM v GROUP BY delivery_date
)
SELECT v.delivery_date, count(*)::BIGINT AS late_lines, min(cursor) AS oldest_late_cursor,
  date_diff('second', min(cursor), max(d.wm))::BIGINT AS max_lag_seconds
FROM v JOIN d USING (delivery_date) WHERE v.cursor <= d.wm GROUP BY v.delivery_date
