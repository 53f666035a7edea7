SELECT syslog_identifier, {{message_pattern message}} AS pattern, count(*) AS records,
       count(*) FILTER (priority <= 3) AS errors, count(DISTINCT host) AS hosts,
       count(DISTINCT message) AS variants, min(ts) AS first_ts, max(ts) AS last_ts, min(message) AS example
FROM {{distinct_records}}
WHERE message IS NOT NULL
GROUP BY ALL
