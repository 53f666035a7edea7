-- Each distinct snapshot, with the number of good ones before it and its position in its run of failures.
WITH outcomes AS (
    SELECT host, regexp_replace(boot_id, '\n$', '') AS boot_id, ts, reject_reason IS NOT NULL AS failed
    FROM (SELECT DISTINCT * FROM {{cpu_validate}})
), runs AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (
               PARTITION BY host, boot_id ORDER BY ts, failed DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS run
    FROM outcomes
)
SELECT *, row_number() OVER (PARTITION BY host, boot_id, run ORDER BY ts, failed DESC) AS place FROM runs
