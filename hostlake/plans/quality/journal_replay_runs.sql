SELECT host, seqnum_id, min(seqnum) AS first_seqnum, max(seqnum) AS last_seqnum, count(*) AS records,
       sum(copies - 1)::BIGINT AS extra_rows, max(copies) AS max_copies, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT *, seqnum - row_number() OVER (PARTITION BY host, seqnum_id ORDER BY seqnum) AS run
    FROM (SELECT host, seqnum_id, seqnum, ts, count(*) AS copies FROM journal_lake GROUP BY ALL HAVING copies > 1)
)
GROUP BY host, seqnum_id, run
