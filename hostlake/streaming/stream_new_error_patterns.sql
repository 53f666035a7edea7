SELECT pattern, ts AS first_ts, host AS first_host, systemd_unit AS first_unit, message AS first_message,
       max(ts) OVER (PARTITION BY pattern) AS last_ts
FROM (SELECT *, {{message_pattern message}} AS pattern FROM journal_lake WHERE priority <= 3 AND message IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY pattern ORDER BY ts, host, seqnum_id, seqnum) = 1
