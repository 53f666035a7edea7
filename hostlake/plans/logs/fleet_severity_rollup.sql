SELECT CASE grouping(site, host_role, host) WHEN 0 THEN 'host' WHEN 1 THEN 'role' WHEN 3 THEN 'site' ELSE 'fleet' END
           AS level,
       site, host_role, host, count(*) AS records, count(*) FILTER (priority <= 3) AS errors,
       count(*) FILTER (priority = 4) AS warnings, count(*) FILTER (priority > 4) AS routine,
       count(*) FILTER (priority IS NULL) AS unrated, count(DISTINCT host) AS hosts, errors / records AS error_share
FROM {{distinct_records}} LEFT JOIN fleet_hosts USING (host)
GROUP BY ROLLUP (site, host_role, host)
HAVING records > 0
