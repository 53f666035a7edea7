-- Each host's logs and load in windows of width $1.
SELECT host, window_start, coalesce(records, 0) AS records, coalesce(errors, 0) AS errors,
       coalesce(failing_units, 0) AS failing_units, coalesce(intervals, 0) AS intervals, busy_share
FROM (
    SELECT host, time_bucket($1, ts) AS window_start, count(*) AS records, count(*) FILTER (priority <= 3) AS errors,
           count(DISTINCT systemd_unit) FILTER (priority <= 3) AS failing_units
    FROM {{distinct_records}}
    GROUP BY ALL
) FULL JOIN (
    SELECT host, time_bucket($1, ts) AS window_start, count(*) AS intervals, sum(busy) / sum(total) AS busy_share
    FROM {{host_intervals}}
    GROUP BY ALL
) USING (host, window_start)
