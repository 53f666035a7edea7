WITH increases AS (
    SELECT host, boot_id, cpu, ts, lag(ts) OVER w AS previous_ts,
           "user" - lag("user") OVER w AS "user", nice - lag(nice) OVER w AS nice,
           system - lag(system) OVER w AS system, idle - lag(idle) OVER w AS idle,
           iowait - lag(iowait) OVER w AS iowait, irq - lag(irq) OVER w AS irq,
           soft_irq - lag(soft_irq) OVER w AS soft_irq, steal - lag(steal) OVER w AS steal
    FROM (SELECT DISTINCT * FROM cpu_lake)
    WINDOW w AS (PARTITION BY host, boot_id, cpu ORDER BY ts)
)
SELECT *, epoch_us(ts) - epoch_us(previous_ts) AS elapsed_us,
       "user" + nice + system + irq + soft_irq + steal AS busy, busy + idle + iowait AS total
FROM increases
WHERE least("user", nice, system, idle, iowait, irq, soft_irq, steal) >= 0 AND total > 0
