WITH sequences AS (
    SELECT seqnum_id, saved.seqnum AS saved_seqnum, max(records.seqnum) AS stored_seqnum,
           count(*) FILTER (records.seqnum > saved.seqnum) AS beyond
    FROM (SELECT seqnum_id FROM journal_cursors UNION SELECT seqnum_id FROM journal_lake)
    LEFT JOIN {{usable_cursors}} AS saved USING (seqnum_id)
    LEFT JOIN {{distinct_records}} AS records USING (seqnum_id)
    GROUP BY ALL
)
SELECT seqnum_id, saved_seqnum, stored_seqnum,
       CASE WHEN seqnum_id NOT IN (SELECT seqnum_id FROM journal_cursors) THEN 'missing'
            WHEN saved_seqnum IS NULL THEN 'unusable'
            WHEN stored_seqnum IS NULL THEN 'orphan'
            WHEN saved_seqnum < stored_seqnum THEN 'behind'
            WHEN saved_seqnum > stored_seqnum THEN 'ahead' ELSE 'in_step' END AS status,
       CASE WHEN saved_seqnum IS NOT NULL THEN beyond END AS would_replay
FROM sequences
