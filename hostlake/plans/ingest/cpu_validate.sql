WITH lines AS (
    SELECT * FROM {{tokenised_cpu_lines}}
), first_faults AS (
    SELECT host, boot_id, ts, line_no, CASE WHEN len(counters) = 8 THEN list_position(counters, NULL) END AS counter_no
    FROM lines
    WHERE list_count(counters) < 8
    QUALIFY row_number() OVER (PARTITION BY host, boot_id, ts ORDER BY line_no) = 1
)
SELECT host, boot_id, ts,
       CASE WHEN stat IS NULL THEN 'read_error'
            WHEN (host, boot_id, ts) NOT IN (SELECT (host, boot_id, ts) FROM lines) THEN 'no_cpu_lines'
            WHEN counter_no IS NOT NULL THEN 'bad_counter'
            WHEN line_no IS NOT NULL THEN 'too_few_fields'
       END AS reject_reason,
       line_no, counter_no::BIGINT AS counter_no
FROM cpu_raw LEFT JOIN first_faults USING (host, boot_id, ts)
