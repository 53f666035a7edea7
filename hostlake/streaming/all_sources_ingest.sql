WITH inputs AS (
    SELECT 'journal' AS source, host, coalesce(journal_enabled, false) AS is_on, is_blank, reject_reason
    FROM {{checked_lines}} LEFT JOIN fleet_hosts USING (host)
    UNION ALL
    SELECT 'cpu', host, coalesce(cpu_enabled, false), false, reject_reason
    FROM {{cpu_validate}} LEFT JOIN fleet_hosts USING (host)
), parsed AS (
    SELECT 'journal' AS source, host, ts FROM {{landed_records}} JOIN fleet_hosts USING (host) WHERE journal_enabled
    UNION ALL
    SELECT 'cpu', host, ts FROM {{cpu_parse}} JOIN fleet_hosts USING (host) WHERE cpu_enabled
)
SELECT source, host, inputs, skipped, rejected, coalesce(stored, 0) AS stored, first_ts, last_ts
FROM (
    SELECT source, host, count(*) AS inputs, count(*) FILTER (NOT is_on OR is_blank) AS skipped,
           count(reject_reason) FILTER (is_on AND NOT is_blank) AS rejected
    FROM inputs
    GROUP BY ALL
) LEFT JOIN (
    SELECT source, host, count(*) AS stored, min(ts) AS first_ts, max(ts) AS last_ts FROM parsed GROUP BY ALL
) USING (source, host)
