SELECT line_id, host, landed_at, line, strlen(line) AS line_bytes
FROM {{checked_lines}}
WHERE NOT is_blank AND reject_reason = 'malformed_json'
