SELECT host, boot_id, ts, line_no, cpu,
       counters[1] AS "user", counters[2] AS nice, counters[3] AS system, counters[4] AS idle,
       counters[5] AS iowait, counters[6] AS irq, counters[7] AS soft_irq, counters[8] AS steal
FROM {{tokenised_cpu_lines}}
