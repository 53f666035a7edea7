SELECT line_id, monotonic_ts, seqnum, priority, syslog_facility, pid, uid FROM {{checked_lines}}
