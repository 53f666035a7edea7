WITH ends AS (
    SELECT host, boot_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, min(ts) AS first_ts, max(ts) AS last_ts,
           arg_min(counters, ts) AS opening, arg_max(counters, ts) AS closing
    FROM (SELECT *, [idle, iowait, "user", nice, system, irq, soft_irq, steal] AS counters FROM cpu_lake)
    WHERE cpu = 'all'
    GROUP BY ALL
)
SELECT host, boot_id, window_start, first_ts, last_ts,
       list_sum(changes)::BIGINT AS total, list_sum(changes[3:])::BIGINT AS busy,
       CASE WHEN list_min(changes) >= 0 THEN busy / nullif(total, 0) END AS busy_share
FROM (SELECT *, [closing[i] - opening[i] FOR i IN range(1, 9)] AS changes FROM ends)
