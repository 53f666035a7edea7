WITH records AS (
    SELECT host, seqnum_id, seqnum FROM journal_lake
    UNION
    SELECT host, seqnum_id, seqnum FROM {{checked_lines}} WHERE reject_reason IS NULL
), islands AS (
    SELECT *, seqnum::HUGEINT - row_number() OVER (PARTITION BY host, seqnum_id ORDER BY seqnum) AS island FROM records
)
SELECT host, seqnum_id, min(seqnum) AS first_seqnum, max(seqnum) AS last_seqnum, count(*) AS records
FROM islands
GROUP BY host, seqnum_id, island
