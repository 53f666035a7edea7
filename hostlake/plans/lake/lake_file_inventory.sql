SELECT source, date, hour, count(*) AS files, count(DISTINCT host) AS hosts,
       count(*) FILTER (finished) AS finished_files,
       coalesce(sum(size_bytes) FILTER (finished), 0)::BIGINT AS finished_bytes,
       count(*) FILTER (finished AND size_bytes < 8192) AS small_files,
       count(*) FILTER (NOT finished) AS unfinished_files,
       coalesce(sum(size_bytes) FILTER (NOT finished), 0)::BIGINT AS unfinished_bytes
FROM {{file_paths}}
GROUP BY ALL
