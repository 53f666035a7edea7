SELECT line_id, seqnum_id, cursor, syslog_identifier, systemd_unit, comm, boot_id, transport FROM {{checked_lines}}
