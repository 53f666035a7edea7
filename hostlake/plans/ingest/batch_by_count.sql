SELECT host, line_id, ts, (row_number() OVER (PARTITION BY host ORDER BY line_id) - 1) // 10000 AS batch_no
FROM {{landed_records}}
