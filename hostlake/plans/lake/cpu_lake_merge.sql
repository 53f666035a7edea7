WITH stored AS (
    SELECT DISTINCT host, boot_id, ts, cpu,
           struct_pack("user", nice, system, idle, iowait, irq, soft_irq, steal) AS counters
    FROM cpu_lake
), landed AS (
    SELECT host, boot_id, ts, cpu,
           min(struct_pack("user", nice, system, idle, iowait, irq, soft_irq, steal)) AS counters
    FROM {{cpu_parse}}
    GROUP BY ALL
)
SELECT host, boot_id, ts, cpu, unnest(coalesce(stored.counters, landed.counters)),
       CASE WHEN landed.counters IS NULL THEN 'stored'
            WHEN stored.counters IS NULL THEN 'inserted'
            WHEN stored.counters = landed.counters THEN 'matched' ELSE 'conflict' END AS outcome
FROM stored FULL JOIN landed USING (host, boot_id, ts, cpu)
