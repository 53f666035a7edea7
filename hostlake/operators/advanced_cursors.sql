-- The usable cursors moved up to $1, which has each sequence's newest seqnum and cursor.
SELECT seqnum_id,
       greatest(saved.seqnum, $1.seqnum) AS seqnum,
       CASE WHEN saved.seqnum IS NULL OR $1.seqnum > saved.seqnum THEN $1.cursor ELSE saved.cursor END AS cursor,
       saved.seqnum AS previous_seqnum,
       CASE WHEN saved.seqnum IS NULL THEN 'inserted'
            WHEN $1.seqnum > saved.seqnum THEN 'advanced' ELSE 'kept' END AS action
FROM {{usable_cursors}} AS saved FULL JOIN $1 USING (seqnum_id)
