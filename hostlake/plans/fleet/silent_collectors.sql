WITH seen AS (
    SELECT host, source, max(ts) AS last_ts FROM {{union_sources}} GROUP BY ALL
), collectors AS (
    SELECT host, unnest(['journal', 'cpu']) AS source FROM (SELECT host FROM seen UNION SELECT host FROM fleet_hosts)
)
SELECT host, source, coalesce(CASE source WHEN 'cpu' THEN cpu_enabled ELSE journal_enabled END, false) AS enabled,
       last_ts,
       CASE WHEN fleet_hosts.host IS NULL THEN 'unlisted'
            WHEN NOT enabled AND last_ts IS NULL THEN 'off'
            WHEN NOT enabled THEN 'unexpected'
            WHEN last_ts IS NULL THEN 'never_seen'
            WHEN last_ts < TIMESTAMPTZ '2025-03-11 06:00:00+00' THEN 'silent' ELSE 'ok' END AS status
FROM collectors LEFT JOIN seen USING (host, source) LEFT JOIN fleet_hosts USING (host)
