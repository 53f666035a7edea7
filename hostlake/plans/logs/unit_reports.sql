SELECT host, seqnum_id, seqnum, boot_id, ts, monotonic_ts,
       {{json_string members['UNIT']}} AS unit,
       {{json_string members['UNIT_RESULT']}} AS unit_result,
       {{json_string members['JOB_TYPE']}} = 'start' AND {{json_string members['JOB_RESULT']}} = 'done' AS started
FROM {{records_with_members}}
WHERE unit IS NOT NULL
