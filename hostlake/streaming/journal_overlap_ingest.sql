SELECT line_id, host, seqnum_id, seqnum, cursor, ts, priority, message
FROM {{landed_records}} ANTI JOIN journal_lake USING (host, seqnum_id, seqnum)
QUALIFY row_number() OVER (PARTITION BY host, seqnum_id, seqnum ORDER BY line_id) = 1
