SELECT TIMESTAMP '2026-12-15 00:00:00' AS watermark, max(cursor) AS source_max,
  count(*) FILTER (WHERE cursor > TIMESTAMP '2026-12-15 00:00:00')::BIGINT AS pending_lines,
  count(*) FILTER (WHERE cursor > TIMESTAMP '2026-12-15 00:00:00') > 0 AS is_stale
FROM {{feed_cursor}}
