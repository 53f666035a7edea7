SELECT host, cpu, date_trunc('hour', ts) AS hour_start, count(*) AS intervals,
       sum("user")::BIGINT AS "user", sum(nice)::BIGINT AS nice, sum(system)::BIGINT AS system,
       sum(idle)::BIGINT AS idle, sum(iowait)::BIGINT AS iowait, sum(irq)::BIGINT AS irq,
       sum(soft_irq)::BIGINT AS soft_irq, sum(steal)::BIGINT AS steal,
       sum(busy) / sum(total) AS busy_share, max(busy / total) AS peak_share
FROM {{cpu_intervals}}
GROUP BY ALL
