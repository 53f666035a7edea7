SELECT line_id, host, field_key, {{json_type_name members[field_key]}} AS json_type
FROM (
    UNPIVOT (
        SELECT line_id, host, members, message IS NULL AS "MESSAGE", priority IS NULL AS "PRIORITY",
               syslog_facility IS NULL AS "SYSLOG_FACILITY", syslog_identifier IS NULL AS "SYSLOG_IDENTIFIER",
               systemd_unit IS NULL AS "_SYSTEMD_UNIT", pid IS NULL AS "_PID", uid IS NULL AS "_UID",
               comm IS NULL AS "_COMM", boot_id IS NULL AS "_BOOT_ID", transport IS NULL AS "_TRANSPORT"
        FROM {{landed_records}}
    ) ON COLUMNS(* EXCLUDE (line_id, host, members)) INTO NAME field_key VALUE is_null
)
WHERE is_null AND json_type(members[field_key]) <> 'NULL'
