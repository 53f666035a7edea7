SELECT source, date, hour, count(*) AS row_count, min(ts) AS min_ts, max(ts) AS max_ts
FROM {{union_sources}}
GROUP BY ALL
