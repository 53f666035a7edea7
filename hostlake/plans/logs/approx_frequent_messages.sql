SELECT message, count(*) AS estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM journal_lake
WHERE message IS NOT NULL
GROUP BY message
QUALIFY 500 * estimate >= total_rows
