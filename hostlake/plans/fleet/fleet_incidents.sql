-- Each error is tied to the one before it on its host and of its kind; the least number then spreads along ties.
WITH RECURSIVE errors AS MATERIALIZED (
    SELECT host, seqnum_id, seqnum, ts, systemd_unit, {{message_pattern message}} AS pattern,
           row_number() OVER (ORDER BY ts, host, seqnum_id, seqnum) AS n
    FROM {{distinct_records}}
    WHERE priority <= 3
), ties AS MATERIALIZED (
    SELECT unnest([n, earlier]) AS near, unnest([earlier, n]) AS far
    FROM (
        SELECT n, ts, lag(n) OVER w AS earlier, lag(ts) OVER w AS earlier_ts
        FROM errors WINDOW w AS (PARTITION BY host ORDER BY n)
        UNION ALL
        SELECT n, ts, lag(n) OVER v, lag(ts) OVER v
        FROM errors WHERE systemd_unit IS NOT NULL AND pattern IS NOT NULL
        WINDOW v AS (PARTITION BY systemd_unit, pattern ORDER BY n)
    )
    WHERE ts <= earlier_ts + INTERVAL 60 SECOND
), labels (n, incident) USING KEY (n) AS (
    SELECT n, n FROM errors
    UNION ALL
    SELECT far, min(changed.incident)
    FROM labels AS changed JOIN ties ON near = changed.n JOIN recurring.labels AS known ON known.n = far
    WHERE changed.incident < known.incident
    GROUP BY far
)
SELECT arg_min(host, n) AS host, arg_min(seqnum_id, n) AS seqnum_id, arg_min(seqnum, n) AS seqnum,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS errors, count(DISTINCT host) AS hosts,
       count(DISTINCT systemd_unit) AS units
FROM errors JOIN labels USING (n)
GROUP BY incident
HAVING count(*) > 1
