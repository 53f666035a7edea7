SELECT host, boot_id, ts, line_no, line FROM {{tokenised_cpu_lines}}
