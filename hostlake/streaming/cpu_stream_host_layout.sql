WITH RECURSIVE samples AS MATERIALIZED (
    SELECT host, ts, row_number() OVER (PARTITION BY host ORDER BY ts) AS n FROM {{cpu_parse}}
), openers AS (
    SELECT host, 0::BIGINT AS batch_no, n, ts FROM samples WHERE n = 1
    UNION ALL
    SELECT host, batch_no + 1, min(samples.n), min(samples.ts)
    FROM openers JOIN samples USING (host)
    WHERE samples.n - openers.n >= 10000 OR samples.ts >= openers.ts + INTERVAL 5 MINUTE
    GROUP BY host, batch_no
)
SELECT samples.host, batch_no, count(*) AS row_count, min(samples.ts) AS first_ts, max(samples.ts) AS last_ts,
       strftime(openers.ts, '%Y-%m-%d') AS date, strftime(openers.ts, '%H') AS hour,
       count(*) FILTER (date_trunc('hour', samples.ts) <> date_trunc('hour', openers.ts)) AS spilled
FROM samples ASOF JOIN openers ON samples.host = openers.host AND samples.n >= openers.n
GROUP BY ALL
