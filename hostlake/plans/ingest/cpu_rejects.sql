SELECT * FROM {{cpu_validate}} WHERE reject_reason IS NOT NULL
