WITH cores AS (
    SELECT host, boot_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, cpu,
           sum(busy) AS busy, sum(total) AS total
    FROM {{cpu_intervals}}
    WHERE cpu <> 'all'
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY host, boot_id, window_start ORDER BY busy / total DESC, cpu) AS place
    FROM cores
)
SELECT host, boot_id, window_start, count(*) AS cores, arg_min(cpu, place) AS hottest_cpu,
       max(busy / total) AS hottest_share, min(busy / total) AS coolest_share,
       sum(busy) FILTER (place > 1) / sum(total) FILTER (place > 1) AS others_share,
       hottest_share >= 0.9 AND others_share < 0.5 AS pinned
FROM ranked
GROUP BY host, boot_id, window_start
HAVING count(*) > 1
