SELECT *, floor(gap_us / (1000 * interval_ms) + 0.5)::BIGINT - 1 AS missed
FROM (
    SELECT host, boot_id, lag(ts) OVER w AS gap_start, ts AS gap_end,
           epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap_us,
           CASE WHEN cpu_interval_ms > 0 THEN cpu_interval_ms ELSE 10000 END AS interval_ms
    FROM (SELECT DISTINCT host, boot_id, ts FROM cpu_lake) LEFT JOIN fleet_hosts USING (host)
    WINDOW w AS (PARTITION BY host, boot_id ORDER BY ts)
)
WHERE gap_us > 1500 * interval_ms
