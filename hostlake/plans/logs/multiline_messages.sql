WITH marked AS (
    SELECT *, coalesce(
               regexp_matches(message, '^[ \t]') AND monotonic_ts - lag(monotonic_ts) OVER w BETWEEN 0 AND 1000000,
               false
           ) AS continues
    FROM {{distinct_records}}
    WHERE transport = 'stdout' AND pid IS NOT NULL AND message IS NOT NULL
    WINDOW w AS (PARTITION BY host, seqnum_id, boot_id, pid ORDER BY seqnum)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY host, seqnum_id, boot_id, pid ORDER BY seqnum) AS block
    FROM marked
)
SELECT host, seqnum_id, min(seqnum) AS seqnum, first(ts ORDER BY seqnum) AS ts, pid,
       first(systemd_unit ORDER BY seqnum) AS systemd_unit, count(*) AS lines,
       string_agg(message, chr(10) ORDER BY seqnum) AS message
FROM numbered
GROUP BY host, seqnum_id, boot_id, pid, block
HAVING lines > 1
