SELECT *, {{json_members fields}} AS members FROM {{distinct_records}}
