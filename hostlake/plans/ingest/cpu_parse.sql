SELECT * EXCLUDE (line_no) REPLACE (regexp_replace(boot_id, '\n$', '') AS boot_id)
FROM {{cpu_counters}} ANTI JOIN {{cpu_rejects}} USING (host, boot_id, ts)
