SELECT old_date, old_hour, strftime(ts, '%Y-%m-%d') AS date, strftime(ts, '%H') AS hour,
       count(*) AS row_count, count(DISTINCT file_id) AS files,
       old_date || old_hour IS DISTINCT FROM strftime(ts, '%Y-%m-%d%H') AS moved
FROM (SELECT DISTINCT * FROM cpu_lake)
LEFT JOIN (
    SELECT file_id, date AS old_date, hour AS old_hour FROM {{file_paths}} WHERE source = 'cpu' AND finished
) USING (file_id)
GROUP BY ALL
