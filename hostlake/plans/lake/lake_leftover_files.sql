SELECT file_id, host, source, path, size_bytes, modified_at,
       max(modified_at) FILTER (finished) OVER (PARTITION BY host, source) AS last_finished_at,
       coalesce(modified_at < last_finished_at, false) AS abandoned
FROM {{file_paths}}
QUALIFY NOT finished
