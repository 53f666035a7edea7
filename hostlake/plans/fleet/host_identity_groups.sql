WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT host, nullif({{json_string members['_MACHINE_ID']}}, '') AS machine_id FROM {{records_with_members}}
), reached AS (
    SELECT host, host AS other FROM uses
    UNION
    SELECT reached.host, far.host
    FROM reached JOIN uses AS near ON near.host = reached.other JOIN uses AS far USING (machine_id)
)
SELECT host, (SELECT count(machine_id) FROM uses WHERE uses.host = reached.host) AS machine_ids,
       min(other) AS group_host, count(*) AS group_size
FROM reached
GROUP BY host
