WITH parts AS (
    SELECT *, [part[3:] FOR part IN string_split(cursor, ';')] AS part
    FROM {{decoded_lines reject_reason <> 'malformed_json'}}
    WHERE regexp_full_match(cursor, replace('s=H;i=H;b=H;m=H;t=H;x=H', 'H', '[0-9a-f]+'))
), numbers AS (
    SELECT *, [TRY_CAST(TRY_CAST('0x0' || ltrim(digits, '0') AS UBIGINT) AS BIGINT) FOR digits IN part] AS number
    FROM parts
)
SELECT line_id, host, reject_reason,
       concat_ws(',', if(ts IS NULL, 'ts', NULL), if(monotonic_ts IS NULL, 'monotonic_ts', NULL),
                 if(seqnum IS NULL, 'seqnum', NULL), if(seqnum_id IS NULL, 'seqnum_id', NULL)) AS repaired,
       cursor, coalesce(monotonic_ts, number[4]) AS monotonic_ts, coalesce(ts, make_timestamptz(number[5])) AS ts,
       coalesce(seqnum, number[2]) AS seqnum, coalesce(seqnum_id, part[1]) AS seqnum_id,
       message, priority, syslog_facility, syslog_identifier, systemd_unit, pid, uid, comm, boot_id, transport, fields
FROM numbers
WHERE number[2] IS NOT NULL AND number[4] IS NOT NULL AND number[5] IS NOT NULL
