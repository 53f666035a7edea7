SELECT host, seqnum_id, seqnum, cursor, ts, priority, systemd_unit, message, origin
FROM (
    SELECT *, 'stored' AS origin FROM journal_lake
    UNION ALL BY NAME
    SELECT *, 'inserted' AS origin FROM {{journal_parse}}
)
QUALIFY row_number() OVER (PARTITION BY host, seqnum_id, seqnum ORDER BY line_id NULLS FIRST) = 1
