WITH entries AS (
    SELECT transport, host, transport_records, unnest(map_entries(members), recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY transport) AS transport_records FROM {{records_with_members}})
)
SELECT transport, key AS field_key, kind AS json_type, count(*) AS records, count(DISTINCT host) AS hosts,
       count(*) / transport_records AS share,
       CASE WHEN kind = 'string' THEN count(DISTINCT value ->> '$') END AS distinct_values
FROM (SELECT *, {{json_type_name value}} AS kind FROM entries)
GROUP BY transport, key, kind, transport_records
