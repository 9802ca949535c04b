SELECT l.file_name, l.lines, coalesce(r.rejected, 0)::BIGINT AS rejected,
  coalesce(r.rejected, 0)::DOUBLE / l.lines AS reject_share
FROM (SELECT file_name, count(DISTINCT line_no)::BIGINT AS lines FROM order_feed GROUP BY file_name) l
LEFT JOIN (SELECT file_name, count(*) AS rejected FROM {{rejected_orders}} GROUP BY file_name) r USING (file_name)
