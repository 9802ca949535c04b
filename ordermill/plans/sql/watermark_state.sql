SELECT f.feed, coalesce(l.watermark, '1900-01-01 00:00:00') AS watermark, l.run_id, l.kind
FROM (SELECT DISTINCT feed FROM load_runs) f
LEFT JOIN (SELECT feed, arg_max(watermark, run_id) AS watermark, max(run_id) AS run_id, arg_max(kind, run_id) AS kind
           FROM load_runs WHERE finished_at IS NOT NULL GROUP BY feed) l USING (feed)
