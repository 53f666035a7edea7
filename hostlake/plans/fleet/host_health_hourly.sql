SELECT host, window_start AS hour_start, host_role, site, records, errors, failing_units, intervals, busy_share
FROM {{host_activity INTERVAL 1 HOUR}} LEFT JOIN fleet_hosts USING (host)
