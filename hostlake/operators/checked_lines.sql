-- Every landed journal line with its members, its typed values except message and fields, and its verdict.
WITH decoded AS (
    SELECT *, regexp_full_match(line, '[ \t\r\n]*') AS is_blank, {{json_members line}} AS members
    FROM journal_raw
), typed AS (
    SELECT *,
           {{json_string members['__CURSOR']}} AS cursor,
           {{json_quoted_integer members['__MONOTONIC_TIMESTAMP']}} AS monotonic_ts,
           make_timestamptz({{json_quoted_integer members['__REALTIME_TIMESTAMP']}}) AS ts,
           {{json_quoted_integer members['__SEQNUM']}} AS seqnum,
           {{json_string members['__SEQNUM_ID']}} AS seqnum_id,
           {{json_quoted_integer members['PRIORITY']}} AS priority,
           {{json_quoted_integer members['SYSLOG_FACILITY']}} AS syslog_facility,
           {{json_string members['SYSLOG_IDENTIFIER']}} AS syslog_identifier,
           {{json_string members['_SYSTEMD_UNIT']}} AS systemd_unit,
           {{json_quoted_integer members['_PID']}} AS pid,
           {{json_quoted_integer members['_UID']}} AS uid,
           {{json_string members['_COMM']}} AS comm,
           {{json_string members['_BOOT_ID']}} AS boot_id,
           {{json_string members['_TRANSPORT']}} AS transport
    FROM decoded
)
SELECT *,
       CASE WHEN NOT ({{is_json_object line}} OR regexp_full_match(line, '[ \t\r\n]*null[ \t\r\n]*'))
                THEN 'malformed_json'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN monotonic_ts IS NULL THEN 'bad_monotonic_ts'
            WHEN seqnum IS NULL THEN 'bad_seqnum'
            WHEN seqnum_id IS NULL THEN 'bad_seqnum_id'
            WHEN cursor IS NULL THEN 'bad_cursor'
       END AS reject_reason
FROM typed
