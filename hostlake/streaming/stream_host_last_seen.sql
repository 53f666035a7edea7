SELECT host, source, count(*) OVER (PARTITION BY host, source) AS events, ts AS last_ts, event_no AS last_event_no,
       payload AS last_payload
FROM source_events
QUALIFY row_number() OVER (PARTITION BY host, source ORDER BY ts DESC, event_no DESC) = 1
