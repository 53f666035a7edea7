SELECT host, window_start, busy_share AS actual, lag(busy_share) OVER w AS previous
FROM {{host_activity INTERVAL 5 MINUTE}}
WHERE intervals > 0
WINDOW w AS (PARTITION BY host ORDER BY window_start)
QUALIFY lag(window_start, 3) OVER w = window_start - INTERVAL 15 MINUTE
    AND window_start >= TIMESTAMPTZ '2025-03-11 00:00:00+00'
