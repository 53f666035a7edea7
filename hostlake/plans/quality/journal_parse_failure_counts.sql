SELECT host, count(*) AS lines, count(*) FILTER (is_blank) AS blank,
       count(*) FILTER (NOT is_blank AND reject_reason = 'malformed_json') AS malformed,
       count(*) FILTER (reject_reason <> 'malformed_json') AS parse_failures,
       count(*) FILTER (reject_reason IS NULL) AS valid,
       parse_failures // 100 AS warnings,
       (list(line_id ORDER BY line_id) FILTER (reject_reason <> 'malformed_json'))[100] AS first_warning_line_id
FROM {{checked_lines}}
GROUP BY host
