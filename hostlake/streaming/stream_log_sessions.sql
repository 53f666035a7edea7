WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY host ORDER BY ts) + INTERVAL 300 SECOND, true) AS opens
    FROM journal_lake
)
SELECT host, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS records, count(*) FILTER (priority <= 3) AS errors
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY ts) AS session FROM marked)
GROUP BY host, session
