SELECT host, boot_id, tripped_at,
       count(*) FILTER (NOT failed AND (tripped_at IS NULL OR ts < tripped_at)) AS accepted,
       count(*) FILTER (NOT failed AND ts >= tripped_at) AS held_back, count(*) FILTER (failed) AS failures
FROM (
    SELECT *, min(ts) FILTER (failed AND place = 6) OVER (PARTITION BY host, boot_id) AS tripped_at
    FROM {{sample_outcomes}}
)
GROUP BY ALL
