WITH newest AS (
    SELECT seqnum_id, seqnum, cursor FROM {{landed_records}}
    QUALIFY row_number() OVER (PARTITION BY seqnum_id ORDER BY seqnum DESC, line_id DESC) = 1
)
SELECT * FROM {{advanced_cursors newest}}
