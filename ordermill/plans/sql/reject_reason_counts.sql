SELECT reason, count(*)::BIGINT AS n FROM (SELECT unnest(reasons) AS reason FROM {{rejected_orders}}) GROUP BY reason
