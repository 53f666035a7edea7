CASE WHEN json_type($1) = 'VARCHAR' AND regexp_full_match($1 ->> '$', '[+-]?[0-9]+')
     THEN TRY_CAST($1 ->> '$' AS BIGINT) END
