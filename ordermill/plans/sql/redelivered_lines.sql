SELECT file_name, line_no, count(*)::BIGINT AS copies FROM order_feed GROUP BY file_name, line_no HAVING count(*) > 1
