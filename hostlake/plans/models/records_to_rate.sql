SELECT host, seqnum_id, seqnum,
       CASE WHEN priority BETWEEN 0 AND 3 THEN 'error'
            WHEN priority = 4 THEN 'warning'
            WHEN priority BETWEEN 5 AND 7 THEN 'routine' END AS label
FROM {{distinct_records}}
WHERE message IS NOT NULL AND (label IS NULL OR ts >= TIMESTAMPTZ '2025-03-11 00:00:00+00')
