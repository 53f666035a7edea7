SELECT * FROM {{journal_parse_failure_counts}}
