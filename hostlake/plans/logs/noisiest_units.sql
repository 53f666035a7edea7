SELECT host, day, row_number() OVER (PARTITION BY host, day ORDER BY message_bytes DESC, systemd_unit) AS place,
       systemd_unit, records, message_bytes,
       message_bytes / nullif(sum(message_bytes) OVER (PARTITION BY host, day), 0) AS byte_share
FROM (
    SELECT host, ts::DATE AS day, systemd_unit, count(*) AS records,
           sum(coalesce(strlen(message), 0))::BIGINT AS message_bytes
    FROM {{distinct_records}}
    WHERE systemd_unit IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
