SELECT host, date_trunc('hour', ts) AS hour_start, sum("user" + nice) / sum(total) AS user_share,
       sum(system + irq + soft_irq) / sum(total) AS kernel_share, sum(iowait) / sum(total) AS iowait_share,
       sum(steal) / sum(total) AS steal_share
FROM {{host_intervals}}
GROUP BY ALL
