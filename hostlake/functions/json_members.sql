-- The last value of each top-level key.
SELECT map(list(key), list(value))
FROM (
    SELECT key, arg_max(value, id) AS value
    FROM json_each(CASE WHEN {{is_json_object $1}} THEN $1 END)
    GROUP BY key
)
