SELECT file_id, host, path, size_bytes, modified_at,
       nullif(part.source, '') AS source, nullif(part.date, '') AS date, nullif(part.hour, '') AS hour,
       CASE WHEN part.source <> '' THEN ends_with(path, '.parquet') END AS finished
FROM (
    SELECT *, regexp_extract(
               path, '^source=([^/]+)/date=(\d{4}-\d\d-\d\d)/hour=(\d\d)/[^/]+\.parquet(?:\.tmp)?$',
               ['source', 'date', 'hour']
           ) AS part
    FROM lake_files
)
