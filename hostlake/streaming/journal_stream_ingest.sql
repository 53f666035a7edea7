SELECT seqnum_id, count(*) AS stored, count(DISTINCT seqnum) AS records, count(*) FILTER (priority <= 3) AS errors,
       min(ts) AS first_ts, max(ts) AS last_ts, max(seqnum) AS saved_seqnum,
       first(cursor ORDER BY seqnum DESC, line_id DESC) AS saved_cursor
FROM {{landed_records}}
GROUP BY seqnum_id
