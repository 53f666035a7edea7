SELECT host, seqnum_id, min(seqnum) AS seqnum, boot_id, unit, first(unit_result ORDER BY seqnum) AS unit_result,
       first(ts ORDER BY seqnum) AS down_ts, min(ts) FILTER (unit_result IS NULL) AS up_ts,
       min(monotonic_ts) FILTER (unit_result IS NULL) - first(monotonic_ts ORDER BY seqnum) AS down_us,
       count(unit_result) AS failures
FROM (
    SELECT *, count(*) FILTER (unit_result IS NULL) OVER (
               PARTITION BY host, seqnum_id, boot_id, unit ORDER BY seqnum
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS recoveries_before
    FROM {{unit_reports}}
    WHERE unit_result IS NOT NULL OR started
)
GROUP BY host, seqnum_id, boot_id, unit, recoveries_before
HAVING failures > 0
