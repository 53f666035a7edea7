SELECT * EXCLUDE (batch_ts), strftime(batch_ts, '%Y-%m-%d') AS date, strftime(batch_ts, '%H') AS hour,
       date_trunc('hour', ts) <> date_trunc('hour', batch_ts) AS spilled
FROM (SELECT *, arg_min(ts, line_id) OVER (PARTITION BY host, batch_no) AS batch_ts FROM {{batch_by_count}})
