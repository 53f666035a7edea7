WITH landed AS (
    SELECT landed_at::DATE AS run_date, seqnum_id, seqnum FROM {{landed_records}}
), runs AS (
    SELECT run_date, seqnum_id, newest,
           greatest(saved.seqnum, max(newest) OVER (
               PARTITION BY seqnum_id ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) AS seqnum_before
    FROM (SELECT run_date, seqnum_id, max(seqnum) AS newest FROM landed GROUP BY ALL)
    LEFT JOIN {{usable_cursors}} AS saved USING (seqnum_id)
)
SELECT run_date, seqnum_id, seqnum_before, greatest(seqnum_before, newest) AS seqnum_after,
       count(*) FILTER (seqnum_before IS NULL OR seqnum > seqnum_before) AS loaded,
       count(*) FILTER (seqnum <= seqnum_before) AS skipped
FROM landed JOIN runs USING (run_date, seqnum_id)
GROUP BY ALL
