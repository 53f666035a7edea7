SELECT host, cursor, monotonic_ts, ts, seqnum, seqnum_id, message, priority, syslog_facility, syslog_identifier,
       systemd_unit, pid, uid, comm, boot_id, transport, fields, line_id, landed_at
FROM {{landed_records}}
