SELECT status, count(*)::BIGINT AS n FROM (SELECT DISTINCT ON (file_name, line_no) * FROM order_feed)
WHERE status IS NOT NULL AND status NOT IN ('paid', 'cancelled', 'pending') GROUP BY status
