SELECT line_id, host, seqnum_id, landed.seqnum, landed.cursor, ts, priority, message
FROM {{landed_records}} AS landed JOIN {{usable_cursors}} AS saved USING (seqnum_id)
WHERE landed.seqnum > saved.seqnum
