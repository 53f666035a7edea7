SELECT host, unit, count(*) AS starts, max(ahead) AS peak_starts, first(ts ORDER BY ahead DESC, ts) AS peak_from
FROM (
    SELECT host, unit, ts, count(*) OVER (
               PARTITION BY host, unit ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING
           ) AS ahead
    FROM {{unit_reports}}
    WHERE started
)
GROUP BY host, unit
HAVING peak_starts >= 4
