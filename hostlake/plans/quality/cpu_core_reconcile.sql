SELECT *, all_value - core_sum AS gap, coalesce(all_value - core_sum BETWEEN 0 AND cores, false) AS balanced
FROM (
    SELECT host, boot_id, ts, counter, max(value) FILTER (cpu = 'all') AS all_value,
           coalesce(sum(value) FILTER (cpu <> 'all'), 0)::BIGINT AS core_sum, count(*) FILTER (cpu <> 'all') AS cores
    FROM {{counter_values}}
    GROUP BY ALL
)
