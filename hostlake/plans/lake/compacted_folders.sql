-- The compaction report without its file counts, which depend on how the rewrite was split into tasks.
SELECT strftime(ts, '%Y-%m-%d') AS date, strftime(ts, '%H') AS hour, sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after, count(DISTINCT host) AS hosts,
       sum(coalesce(strlen(message), 0))::BIGINT AS message_bytes
FROM (SELECT *, count(*) AS copies FROM journal_lake GROUP BY ALL)
GROUP BY ALL
