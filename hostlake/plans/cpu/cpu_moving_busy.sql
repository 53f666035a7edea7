SELECT host, boot_id, ts,
       sum(busy) OVER one / sum(total) OVER one AS busy_1m,
       sum(busy) OVER five / sum(total) OVER five AS busy_5m,
       sum(busy) OVER fifteen / sum(total) OVER fifteen AS busy_15m
FROM {{host_intervals}}
WINDOW one AS (PARTITION BY host, boot_id ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING),
       five AS (PARTITION BY host, boot_id ORDER BY epoch_us(ts) RANGE 299999999 PRECEDING),
       fifteen AS (PARTITION BY host, boot_id ORDER BY epoch_us(ts) RANGE 899999999 PRECEDING)
