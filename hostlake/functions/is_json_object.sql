-- DuckDB also accepts trailing commas, NaN and Infinity, so those are ruled out with the strings blanked.
json_valid($1)
AND regexp_matches($1, '^\s*\{')
AND NOT regexp_matches(regexp_replace($1, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
