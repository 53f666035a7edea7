SELECT host, count(*) AS delivered, max(ts) AS last_ts, count(*) FILTER (priority <= 3) AS alerts
FROM journal_lake
GROUP BY host
