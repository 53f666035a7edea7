SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
       date_trunc('hour', ts) AS hour_start, count(DISTINCT (host, seqnum_id, seqnum)) AS records,
       count(*) AS occurrences, count(DISTINCT host) AS hosts
FROM (SELECT *, unnest(regexp_extract_all(message, '[\pL\pN]+')) AS run FROM {{distinct_records}})
WHERE regexp_matches(run, '\pL')
GROUP BY ALL
