SELECT host, count(*) AS windows,
       CASE WHEN count(DISTINCT busy_share) > 1 AND count(DISTINCT records) > 1 THEN corr(busy_share, records) END
           AS records_corr,
       CASE WHEN count(DISTINCT busy_share) > 1 AND count(DISTINCT errors) > 1 THEN corr(busy_share, errors) END
           AS errors_corr
FROM {{host_activity INTERVAL 5 MINUTE}}
WHERE intervals > 0
GROUP BY host
HAVING count(*) >= 3
