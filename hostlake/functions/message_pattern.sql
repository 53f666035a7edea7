array_to_string(
    [CASE WHEN regexp_matches(token, '[0-9]') THEN '<*>' ELSE token END
     FOR token IN regexp_extract_all($1, '[^ \t\r\n]+')],
    ' '
)
