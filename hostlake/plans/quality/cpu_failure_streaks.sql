SELECT host, boot_id, row_number() OVER (PARTITION BY host, boot_id ORDER BY run) AS streak_no,
       min(ts) AS first_ts, max(ts) FILTER (failed) AS last_ts, count(*) FILTER (failed) AS failures,
       min(ts) FILTER (failed AND place = 6) AS tripped_at, min(ts) FILTER (NOT failed) AS recovered_at
FROM {{sample_outcomes}}
GROUP BY host, boot_id, run
HAVING failures > 0
