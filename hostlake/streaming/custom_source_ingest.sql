SELECT event_no, host, ts,
       {{json_quoted_integer members['total_kb']}} AS total_kb,
       {{json_quoted_integer members['free_kb']}} AS free_kb,
       {{json_quoted_integer members['swap_kb']}} AS swap_kb,
       strftime(ts, '%Y-%m-%d') AS date, strftime(ts, '%H') AS hour
FROM (SELECT *, {{json_members payload}} AS members FROM source_events WHERE source = 'memory')
WHERE total_kb IS NOT NULL AND free_kb IS NOT NULL
