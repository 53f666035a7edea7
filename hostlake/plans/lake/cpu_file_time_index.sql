SELECT file_id, path, count(*) AS row_count, count(DISTINCT (samples.host, boot_id, ts)) AS snapshots,
       min(ts) AS min_ts, max(ts) AS max_ts, count(DISTINCT date_trunc('hour', ts)) AS hours,
       epoch_us(modified_at) - epoch_us(min(ts)) AS flush_delay_us
FROM (SELECT DISTINCT * FROM cpu_lake) AS samples LEFT JOIN lake_files USING (file_id)
GROUP BY file_id, path, modified_at
