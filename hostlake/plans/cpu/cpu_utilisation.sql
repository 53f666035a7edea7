SELECT host, boot_id, cpu, ts, elapsed_us, total, busy, busy / total AS busy_share, "user" / total AS user_share,
       system / total AS system_share, iowait / total AS iowait_share, steal / total AS steal_share
FROM {{cpu_intervals}}
