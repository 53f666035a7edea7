WITH units AS (
    SELECT host, date_trunc('minute', ts) AS minute_start, systemd_unit, count(*) AS n
    FROM {{distinct_records}}
    GROUP BY ALL
), minutes AS (
    SELECT host, minute_start, sum(n)::BIGINT AS records,
           first(systemd_unit ORDER BY n DESC, systemd_unit) FILTER (systemd_unit IS NOT NULL) AS top_unit
    FROM units
    GROUP BY ALL
)
SELECT host, minute_start, records,
       sum(records) OVER (
           PARTITION BY host ORDER BY epoch(minute_start) RANGE BETWEEN 1800 PRECEDING AND 60 PRECEDING
       )::BIGINT AS prior_records,
       top_unit
FROM minutes
QUALIFY records >= 10 AND prior_records > 0 AND 6 * records > prior_records
