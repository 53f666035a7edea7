WITH pieces AS (
    SELECT *, unnest(range(date_trunc('minute', previous_ts), ts, INTERVAL 1 MINUTE)) AS minute_start
    FROM {{host_intervals}}
    WHERE elapsed_us <= 600000000
)
SELECT host, minute_start, sum(overlap)::BIGINT AS covered_us,
       sum(overlap * (busy / total)) / sum(overlap) AS busy_share
FROM (
    SELECT *, epoch_us(least(ts, minute_start + INTERVAL 1 MINUTE)) - epoch_us(greatest(previous_ts, minute_start))
               AS overlap
    FROM pieces
)
GROUP BY ALL
