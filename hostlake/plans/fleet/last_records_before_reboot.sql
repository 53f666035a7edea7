SELECT host, boot_id,
       row_number() OVER (PARTITION BY host, boot_id ORDER BY monotonic_ts DESC, seqnum_id DESC, seqnum DESC) AS place,
       seqnum, ts, priority, systemd_unit, message
FROM {{distinct_records}}
WHERE boot_id IS NOT NULL
QUALIFY place <= 10 AND boot_id <> first(boot_id) OVER (PARTITION BY host ORDER BY ts DESC, boot_id DESC)
