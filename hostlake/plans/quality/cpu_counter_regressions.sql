SELECT *, count(*) OVER (PARTITION BY host, boot_id, cpu, ts) AS fallen_counters
FROM (
    SELECT host, boot_id, cpu, ts, counter, lag(ts) OVER w AS previous_ts, lag(value) OVER w AS previous_value,
           value AS new_value
    FROM {{counter_values}}
    WINDOW w AS (PARTITION BY host, boot_id, cpu, counter ORDER BY ts)
)
WHERE new_value < previous_value
