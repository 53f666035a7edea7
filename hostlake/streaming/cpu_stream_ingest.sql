SELECT host, date, hour, count(*) AS stored, count(DISTINCT (boot_id, ts)) AS snapshots,
       count(DISTINCT cpu) FILTER (cpu <> 'all') AS cores, min(ts) AS first_ts, max(ts) AS last_ts,
       max("user") AS max_user, max(idle) AS max_idle
FROM {{cpu_ingest}}
GROUP BY ALL
