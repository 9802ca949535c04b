SELECT prev_status AS from_status, status AS to_status, count(*)::BIGINT AS n
FROM {{order_version_history}} WHERE version_no > 1 GROUP BY ALL
