WITH required AS (
    SELECT 'journal' AS source, ['cursor', 'ts', 'seqnum_id', 'fields'] AS strings,
           ['monotonic_ts', 'seqnum'] AS integers
    UNION ALL
    SELECT 'cpu', ['boot_id', 'ts', 'cpu'], ['user', 'nice', 'system', 'idle', 'iowait', 'irq', 'soft_irq', 'steal']
), judged AS (
    SELECT event_no, host, source, ts,
           CASE WHEN strings IS NULL THEN 'unregistered'
                WHEN strings = [name FOR name IN strings IF json_type(members[name]) = 'VARCHAR']
                 AND integers = [name FOR name IN integers IF json_type(members[name]) LIKE '%BIGINT'
                                                          AND TRY_CAST(members[name] AS BIGINT) IS NOT NULL]
                    THEN 'stored'
                ELSE 'wrong_type' END AS outcome
    FROM (SELECT *, {{json_members payload}} AS members FROM source_events) LEFT JOIN required USING (source)
)
SELECT *, CASE WHEN outcome = 'stored'
               THEN row_number() OVER (PARTITION BY host, source, outcome ORDER BY event_no) END AS place
FROM judged
