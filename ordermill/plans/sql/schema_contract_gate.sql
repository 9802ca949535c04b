-- Header of each upload's latest receipt against the expected order columns.
WITH latest AS (
  SELECT file_name, arg_max(content, received_at) AS content FROM feed_files GROUP BY file_name
), found AS (
  SELECT file_name,
         string_split(regexp_replace(split_part(regexp_replace(content, '^\x{FEFF}', ''), chr(10), 1), chr(13) || '$', ''), ',') AS header
  FROM latest
), expected AS (
  SELECT ['order_id', 'customer_id', 'amount', 'status', 'created_at', 'updated_at', 'channel'] AS want
), checked AS (
  SELECT file_name, header,
         list_filter(want, lambda x: NOT list_contains(header, x)) AS missing,
         list_filter(header, lambda x: NOT list_contains(want, x)) AS extra,
         want
  FROM found, expected
)
SELECT file_name, header, missing, extra,
       CASE WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN len(extra) > 0 THEN 'extra_columns'
            WHEN header <> want THEN 'reordered'
            ELSE 'ok' END AS verdict
FROM checked
