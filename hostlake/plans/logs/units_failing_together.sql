WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT list(DISTINCT systemd_unit) AS members
    FROM journal_lake
    WHERE priority <= 3 AND systemd_unit IS NOT NULL
    GROUP BY host, time_bucket(INTERVAL 5 MINUTE, ts)
), frequent AS (
    SELECT []::VARCHAR[] AS units, count(*) AS n, count(*) AS total FROM baskets
    UNION ALL
    SELECT list_append(units, unit), count(*), total
    FROM frequent JOIN (SELECT members, unnest(members) AS unit FROM baskets)
        ON list_has_all(members, units) AND coalesce(unit > units[-1], true)
    GROUP BY units, unit, total
    HAVING count(*) >= 2 AND 200 * count(*) >= total
)
SELECT array_to_string(units, ',') AS units, len(units) AS unit_count, n AS baskets, n / total AS support
FROM frequent
WHERE len(frequent.units) > 1
