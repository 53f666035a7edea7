SELECT host, seqnum_id, seqnum,
       {{json_string members['_EXE']}} AS exe,
       {{json_string members['_MACHINE_ID']}} AS machine_id,
       {{json_quoted_integer members['_GID']}} AS gid,
       {{json_quoted_integer members['ERRNO']}} AS errno,
       make_timestamptz({{json_quoted_integer members['_SOURCE_REALTIME_TIMESTAMP']}}) AS source_ts,
       epoch_us(ts) - epoch_us(source_ts) AS delay_us
FROM {{records_with_members}}
