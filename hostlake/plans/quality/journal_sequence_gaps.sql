SELECT host, seqnum_id, lag(seqnum) OVER w + 1 AS first_missing, seqnum - 1 AS last_missing,
       seqnum - lag(seqnum) OVER w - 1 AS missing, lag(ts) OVER w AS before_ts, ts AS after_ts,
       coalesce(lag(boot_id) OVER w <> boot_id, false) AS across_boots
FROM {{distinct_records}}
WINDOW w AS (PARTITION BY host, seqnum_id ORDER BY seqnum)
QUALIFY missing > 0
