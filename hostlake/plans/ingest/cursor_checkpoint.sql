WITH newest AS (
    SELECT seqnum_id, seqnum, cursor FROM journal_lake
    QUALIFY row_number() OVER (PARTITION BY seqnum_id ORDER BY seqnum DESC, cursor DESC) = 1
)
SELECT * FROM {{advanced_cursors newest}}
