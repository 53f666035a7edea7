SELECT date_trunc('hour', ts) AS hour_start, systemd_unit, count(*) AS records,
       count(*) FILTER (priority <= 3) AS errors, count(DISTINCT host) AS hosts
FROM {{landed_records}}
GROUP BY ALL
