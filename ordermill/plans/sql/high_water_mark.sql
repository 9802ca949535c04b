SELECT max(cursor) AS watermark, count(cursor)::BIGINT AS lines_counted FROM {{feed_cursor}}
