SELECT *, strftime(ts, '%Y-%m-%d') AS date, strftime(ts, '%H') AS hour
FROM (
    SELECT 'journal' AS source, * FROM journal_lake
    UNION ALL BY NAME
    SELECT 'cpu' AS source, * EXCLUDE (file_id) FROM cpu_lake
)
