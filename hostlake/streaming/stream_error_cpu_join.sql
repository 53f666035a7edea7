SELECT DISTINCT errors.host, seqnum_id, seqnum, errors.ts AS error_ts, samples.boot_id, samples.ts AS sample_ts,
       "user", system, idle, iowait
FROM journal_lake AS errors
JOIN cpu_lake AS samples
    ON samples.host = errors.host AND replace(samples.boot_id, '-', '') = replace(errors.boot_id, '-', '')
   AND abs(epoch_us(samples.ts) - epoch_us(errors.ts)) <= 30000000
WHERE priority <= 3 AND cpu = 'all'
