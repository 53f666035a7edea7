SELECT *, CASE WHEN step_us > 0 THEN 'forward' ELSE 'backward' END AS direction
FROM (
    SELECT host, seqnum_id, seqnum, boot_id, lag(ts) OVER w AS previous_ts, ts,
           epoch_us(ts) - monotonic_ts - lag(epoch_us(ts) - monotonic_ts) OVER w AS step_us
    FROM {{distinct_records}}
    WHERE boot_id IS NOT NULL
    WINDOW w AS (PARTITION BY host, seqnum_id, boot_id ORDER BY seqnum)
)
WHERE abs(step_us) > 1000000
