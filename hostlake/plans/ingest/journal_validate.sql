SELECT line_id, host, reject_reason FROM {{checked_lines}} WHERE NOT is_blank
