SELECT line_id, ts FROM {{checked_lines}}
