SELECT host, seqnum_id, seqnum, cursor, ts, priority, message FROM {{distinct_records}}
