SELECT host, seqnum_id, min(seqnum) AS first_seqnum, max(seqnum) AS last_seqnum,
       count(*) FILTER (stored AND NOT landed) AS only_stored, count(*) FILTER (landed AND NOT stored) AS only_landed,
       count(*) FILTER (stored AND landed) AS in_both, last_seqnum - first_seqnum + 1 - count(*) AS missing,
       count(*) / (last_seqnum - first_seqnum + 1) AS completeness
FROM (
    SELECT host, seqnum_id, seqnum, bool_or(line_id IS NULL) AS stored, bool_or(line_id IS NOT NULL) AS landed
    FROM (SELECT * FROM journal_lake UNION ALL BY NAME SELECT * FROM {{journal_parse}})
    GROUP BY ALL
)
GROUP BY host, seqnum_id
