-- Every CPU line of every landed snapshot, with null for each counter that cannot be read.
WITH lines AS (
    SELECT host, boot_id, ts, unnest(string_split(stat, chr(10))) AS line,
           generate_subscripts(string_split(stat, chr(10)), 1) AS line_no
    FROM cpu_raw
), tokenised AS (
    SELECT *, regexp_extract_all(line, '[^\t-\r\x{85}\pZ]+') AS tokens FROM lines WHERE starts_with(line, 'cpu')
)
SELECT *,
       CASE WHEN tokens[1] = 'cpu' THEN 'all' ELSE substr(tokens[1], 4) END AS cpu,
       [CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS BIGINT) END
        FOR token IN tokens[2:9]] AS counters
FROM tokenised
