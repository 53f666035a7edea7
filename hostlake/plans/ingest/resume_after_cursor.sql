SELECT landed.*
FROM {{journal_parse}} AS landed LEFT JOIN {{usable_cursors}} AS saved USING (seqnum_id)
WHERE saved.seqnum IS NULL OR landed.seqnum > saved.seqnum
