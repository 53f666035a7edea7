SELECT *
FROM (
    SELECT seqnum_id, seqnum,
           regexp_replace(cursor, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS cursor
    FROM journal_cursors
)
WHERE seqnum IS NOT NULL AND cursor <> ''
