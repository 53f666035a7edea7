SELECT window_start, systemd_unit, count(*) AS records, count(*) FILTER (priority <= 3) AS errors,
       errors >= 5 AND 5 * errors >= records AS alert
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM journal_lake
)
GROUP BY window_start, systemd_unit
