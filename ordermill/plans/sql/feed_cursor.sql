-- Distinct feed lines with the parsed load cursor (null when updated_at is not a valid time).
SELECT *,
  CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ \t\n\v\f\r]+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
        AND left(updated_at, 4) <> '0000'
       THEN try_strptime(regexp_replace(updated_at, '[ \t\n\v\f\r]+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') END AS cursor
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM order_feed)
