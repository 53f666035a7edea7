SELECT host, seqnum_id, seqnum, ts, systemd_unit, message,
       coalesce(regexp_matches(message, '[Tt][Ii][Mm][Ee][Dd] [Oo][Uu][Tt]'), false) AS is_hit
FROM {{distinct_records}}
QUALIFY bool_or(is_hit) OVER (PARTITION BY host, seqnum_id ORDER BY seqnum ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
