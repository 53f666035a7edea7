SELECT host, count(*) AS lines,
       list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS p50_lag_us,
       list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_us,
       max(lag) AS max_lag_us, count(*) FILTER (lag > 600000000) AS late_lines,
       count(*) FILTER (seqnum < newest_before) AS out_of_order
FROM (
    SELECT host, seqnum, epoch_us(landed_at) - epoch_us(ts) AS lag,
           max(seqnum) OVER (
               PARTITION BY host, seqnum_id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM {{landed_records}}
)
GROUP BY host
