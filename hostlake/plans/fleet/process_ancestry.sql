WITH RECURSIVE spawns AS MATERIALIZED (
    SELECT host, seqnum_id, boot_id, seqnum, pid, {{json_quoted_integer members['_PPID']}} AS ppid
    FROM {{records_with_members}}
    WHERE pid IS NOT NULL AND boot_id IS NOT NULL
      AND regexp_full_match({{json_string members['_PPID']}}, '[0-9]{1,18}')
), children AS MATERIALIZED (
    SELECT *, (
               SELECT max(parent.seqnum) FROM spawns AS parent
               WHERE parent.host = child.host AND parent.seqnum_id = child.seqnum_id
                 AND parent.boot_id = child.boot_id AND parent.pid = child.ppid AND parent.seqnum < child.seqnum
           ) AS parent_seqnum
    FROM spawns AS child
), traced AS (
    SELECT *, seqnum AS root_seqnum, pid AS root_pid, 0::BIGINT AS depth FROM children WHERE parent_seqnum IS NULL
    UNION ALL
    SELECT children.*, root_seqnum, root_pid, depth + 1
    FROM children JOIN traced
        ON children.host = traced.host AND children.seqnum_id = traced.seqnum_id
       AND children.parent_seqnum = traced.seqnum
)
SELECT * EXCLUDE (boot_id) FROM traced
