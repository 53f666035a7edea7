-- The order of arrival changes nothing.
SELECT * FROM {{cpu_ingest}}
