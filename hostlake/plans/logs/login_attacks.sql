WITH logins AS (
    SELECT host, ts, date_trunc('hour', ts) AS hour_start, split_part(message, ' ', 2) AS outcome,
           split_part(message, ' ', 4) AS account, split_part(message, ' ', 6) AS address
    FROM {{distinct_records}}
    WHERE regexp_full_match(message, 'Login (refused|accepted) for [^ ]+ from [^ ]+ port [0-9]+')
), flagged AS (
    SELECT address, hour_start, count(*) AS refused, count(DISTINCT host) AS hosts,
           count(DISTINCT account) AS accounts, list(ts ORDER BY ts)[10] AS flagged_at
    FROM logins
    WHERE outcome = 'refused'
    GROUP BY ALL
    HAVING refused >= 10
)
SELECT *, (
           SELECT count(*) FROM logins
           WHERE outcome = 'accepted' AND address = flagged.address AND hour_start = flagged.hour_start
             AND ts > flagged_at
       ) AS accepted_after
FROM flagged
