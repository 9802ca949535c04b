WITH cm AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM {{clean_orders}}),
f AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month, date_diff('month', f.cohort_month, cm.month)::INT AS month_offset, s.cohort_size::BIGINT AS cohort_size,
  count(*)::BIGINT AS active, count(*)::DOUBLE / any_value(s.cohort_size) AS retention
FROM cm JOIN f USING (customer_id) JOIN s USING (cohort_month) GROUP BY f.cohort_month, month_offset, s.cohort_size
