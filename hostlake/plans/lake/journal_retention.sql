SELECT host, ts::DATE AS day, count(*) FILTER (NOT expired) AS kept, count(*) FILTER (expired) AS deleted,
       coalesce(sum(coalesce(strlen(message), 0) + strlen(fields)) FILTER (expired), 0)::BIGINT AS deleted_bytes
FROM (
    SELECT *, ts < TIMESTAMPTZ '2025-03-10 12:00:00+00' AND (priority IS NULL OR priority > 3) AS expired
    FROM journal_lake
)
GROUP BY ALL
