WITH arrived AS MATERIALIZED (
    SELECT host, seqnum_id, seqnum, cursor, ts, priority, systemd_unit, message, NULL AS line_id, true AS is_early
    FROM journal_lake
    UNION ALL
    SELECT host, seqnum_id, seqnum, cursor, ts, priority, systemd_unit, message, line_id,
           landed_at < TIMESTAMPTZ '2025-03-12 00:00:00+00'
    FROM {{landed_records}}
), compacted AS (
    SELECT * FROM arrived WHERE is_early
    QUALIFY row_number() OVER (PARTITION BY host, seqnum_id, seqnum, ts ORDER BY line_id NULLS FIRST) = 1
)
SELECT * EXCLUDE (line_id, is_early) FROM compacted WHERE ts >= TIMESTAMPTZ '2025-03-10 12:00:00+00' OR priority <= 3
UNION ALL
SELECT * EXCLUDE (line_id, is_early) FROM arrived WHERE NOT is_early
