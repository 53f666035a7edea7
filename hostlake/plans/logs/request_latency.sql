WITH requests AS (
    SELECT systemd_unit, unnest(regexp_extract(
               message, '^request method=([^ ]+) path=([^ ]+) status=([0-9]{3}) took_ms=([^ ]+)$',
               ['method', 'path', 'status', 'took']
           ))
    FROM {{distinct_records}}
), routes AS (
    SELECT systemd_unit, method,
           array_to_string(
               [CASE WHEN regexp_full_match(part, '[0-9]+') THEN ':id' ELSE part END FOR part IN split(path, '/')], '/'
           ) AS route,
           count(*) AS requests, count(*) FILTER (starts_with(status, '5')) AS server_errors,
           count(*) FILTER (regexp_full_match(took, '[0-9]{1,18}')) AS timed,
           list_sort(list(TRY_CAST(took AS BIGINT)) FILTER (regexp_full_match(took, '[0-9]{1,18}'))) AS times
    FROM requests
    WHERE method <> ''
    GROUP BY ALL
)
SELECT * EXCLUDE (times), times[(50 * timed + 99) // 100] AS p50_ms, times[(95 * timed + 99) // 100] AS p95_ms,
       times[(99 * timed + 99) // 100] AS p99_ms
FROM routes
