SELECT s.province_code, pr.province_name, pr.region, s.segment, s.revenue, s.orders FROM (
  SELECT *, row_number() OVER (PARTITION BY province_code ORDER BY revenue DESC, segment) AS rn
  FROM {{segment_revenue_by_province}} WHERE province_code IS NOT NULL AND segment IS NOT NULL
) s JOIN provinces pr USING (province_code) WHERE rn = 1
