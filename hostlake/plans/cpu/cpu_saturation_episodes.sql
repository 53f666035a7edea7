WITH marked AS (
    SELECT *, previous_ts IS DISTINCT FROM lag(ts) OVER (PARTITION BY host, boot_id ORDER BY ts) AS opens
    FROM {{host_intervals}}
    WHERE 10 * busy >= 9 * total AND elapsed_us <= 600000000
)
SELECT host, boot_id, min(previous_ts) AS start_ts, max(ts) AS end_ts, count(*) AS intervals,
       sum(busy) / sum(total) AS busy_share
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host, boot_id ORDER BY ts) AS episode FROM marked)
GROUP BY host, boot_id, episode
HAVING sum(elapsed_us) >= 60000000
