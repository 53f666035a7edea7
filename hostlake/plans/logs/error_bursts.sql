WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 60 SECOND, true) AS opens
    FROM {{distinct_records}}
    WHERE priority <= 3
    WINDOW w AS (PARTITION BY host, systemd_unit ORDER BY ts, seqnum_id, seqnum)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host, systemd_unit ORDER BY ts) AS burst FROM marked
)
SELECT host, systemd_unit, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS errors,
       min(priority) AS worst_priority, first(message ORDER BY ts, seqnum_id, seqnum) AS first_message,
       count(DISTINCT message) AS distinct_messages
FROM numbered
GROUP BY host, systemd_unit, burst
HAVING errors >= 5
