CASE WHEN json_type($1) = 'VARCHAR' THEN $1 ->> '$' END
