WITH RECURSIVE lines AS MATERIALIZED (
    SELECT host, line_id, landed_at, ts, row_number() OVER (PARTITION BY host ORDER BY line_id) AS n
    FROM {{landed_records}}
), openers AS (
    SELECT host, 0::BIGINT AS batch_no, n, landed_at, ts FROM lines WHERE n = 1
    UNION ALL
    SELECT host, batch_no + 1, min(lines.n), arg_min(lines.landed_at, lines.n), arg_min(lines.ts, lines.n)
    FROM openers JOIN lines USING (host)
    WHERE lines.n > openers.n
      AND (lines.n - openers.n >= 10000 OR lines.landed_at >= openers.landed_at + INTERVAL 60 SECOND)
    GROUP BY host, batch_no
)
SELECT lines.host, batch_no, min(line_id) AS first_line_id, count(*) AS row_count,
       strftime(openers.ts, '%Y-%m-%d') AS date, strftime(openers.ts, '%H') AS hour,
       min(lines.ts) AS min_ts, max(lines.ts) AS max_ts,
       count(*) FILTER (date_trunc('hour', lines.ts) <> date_trunc('hour', openers.ts)) AS spilled
FROM lines ASOF JOIN openers ON lines.host = openers.host AND lines.n >= openers.n
GROUP BY ALL
