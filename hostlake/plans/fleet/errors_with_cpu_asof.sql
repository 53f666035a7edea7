SELECT errors.host, seqnum_id, seqnum, errors.ts, samples.ts AS sample_ts, busy / total AS busy_share,
       iowait / total AS iowait_share
FROM {{distinct_records}} AS errors
LEFT JOIN {{host_intervals}} AS samples
    ON samples.host = errors.host AND replace(samples.boot_id, '-', '') = replace(errors.boot_id, '-', '')
   AND samples.ts BETWEEN errors.ts - INTERVAL 300 SECOND AND errors.ts
WHERE priority <= 3
QUALIFY row_number() OVER (PARTITION BY errors.host, seqnum_id, seqnum ORDER BY samples.ts DESC, samples.boot_id) = 1
