WITH covered AS (
    SELECT systemd_unit, bool_or(10 * busy >= 9 * total) AS is_high
    FROM journal_lake AS records
    JOIN {{host_intervals}} AS samples
        ON samples.host = records.host AND replace(samples.boot_id, '-', '') = replace(records.boot_id, '-', '')
       AND records.ts > previous_ts AND records.ts <= samples.ts
    WHERE elapsed_us <= 600000000
    GROUP BY records.host, seqnum_id, seqnum, systemd_unit
)
SELECT *, high / covered AS high_share, high / covered / nullif(sum(high) OVER () / sum(covered) OVER (), 0) AS lift
FROM (SELECT systemd_unit, count(*) AS covered, count(*) FILTER (is_high) AS high FROM covered GROUP BY ALL)
