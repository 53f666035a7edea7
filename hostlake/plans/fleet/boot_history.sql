WITH boots AS (
    SELECT host, replace(boot_id, '-', '') AS boot_id, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) FILTER (source = 'journal') AS records, count(*) FILTER (priority <= 3) AS errors,
           count(DISTINCT ts) FILTER (source = 'cpu') AS snapshots
    FROM (SELECT DISTINCT * FROM {{union_sources}} WHERE boot_id IS NOT NULL)
    GROUP BY 1, 2
)
SELECT host, boot_id, row_number() OVER w AS boot_no, first_ts, last_ts, records, errors, snapshots,
       epoch_us(first_ts) - epoch_us(lag(last_ts) OVER w) AS unseen_us
FROM boots
WINDOW w AS (PARTITION BY host ORDER BY last_ts, boot_id)
