SELECT site, counter, row_number() OVER (PARTITION BY site, counter ORDER BY jiffies / total DESC, host) AS place,
       host, jiffies::BIGINT AS jiffies, jiffies / total AS share
FROM (
    UNPIVOT (
        SELECT host, sum(steal) AS steal, sum(iowait) AS iowait, sum(total) AS total
        FROM {{host_intervals}}
        GROUP BY host
    ) ON steal, iowait INTO NAME counter VALUE jiffies
) LEFT JOIN fleet_hosts USING (host)
WHERE jiffies > 0
QUALIFY place <= 5
