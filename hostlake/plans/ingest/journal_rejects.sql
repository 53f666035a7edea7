SELECT line_id, host, line, reject_reason FROM {{checked_lines}} WHERE NOT is_blank AND reject_reason IS NOT NULL
