SELECT message, count(*) AS records FROM {{distinct_records}} WHERE regexp_matches(message, '[^ \t\r\n]') GROUP BY ALL
