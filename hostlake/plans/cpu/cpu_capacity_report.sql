WITH loads AS (
    SELECT host, count(*) AS intervals, list_sort(list(busy / total)) AS shares FROM {{host_intervals}} GROUP BY host
), sizes AS (
    SELECT host, max(cores) AS cores
    FROM (SELECT host, count(DISTINCT cpu) FILTER (cpu <> 'all') AS cores FROM cpu_lake GROUP BY host, boot_id, ts)
    GROUP BY host
)
SELECT host, host_role, cores, intervals, shares[(50 * intervals + 99) // 100] AS p50_share,
       shares[(95 * intervals + 99) // 100] AS p95_share, shares[(99 * intervals + 99) // 100] AS p99_share,
       p95_share * cores AS p95_cores
FROM loads JOIN sizes USING (host) LEFT JOIN fleet_hosts USING (host)
