SELECT source, host, count(*) AS stored, max(event_no) AS last_event_no
FROM (
    SELECT source, host, event_no FROM {{route_by_source}} WHERE outcome = 'stored'
    UNION ALL
    SELECT 'memory', host, event_no FROM {{custom_source_ingest}}
)
GROUP BY ALL
