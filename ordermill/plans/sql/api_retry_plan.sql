-- Per API url: attempts, final status and error, outcome, retry flag, attempts after a 4xx.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY url ORDER BY attempt DESC, requested_at DESC, response_id DESC) AS r,
         coalesce(sum(CASE WHEN status_code BETWEEN 400 AND 499 THEN 1 ELSE 0 END) OVER (
           PARTITION BY url ORDER BY attempt, requested_at, response_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier_4xx
  FROM api_responses
), per_url AS (
  SELECT url, count(*)::INT AS attempts, sum(CASE WHEN earlier_4xx > 0 THEN 1 ELSE 0 END)::INT AS wasted
  FROM ranked GROUP BY url
), final AS (
  SELECT url, status_code AS last_status, error AS last_error,
         CASE WHEN status_code = 200 THEN 'ok'
              WHEN status_code BETWEEN 400 AND 499 THEN 'client_error'
              WHEN status_code IS NULL OR status_code BETWEEN 500 AND 599 THEN 'transient'
              ELSE 'other' END AS outcome
  FROM ranked WHERE r = 1
)
SELECT p.url, p.attempts, f.last_status, f.last_error, f.outcome, f.outcome = 'transient' AS retry, p.wasted
FROM per_url p JOIN final f USING (url)
