-- The timing of flushes changes nothing.
SELECT * FROM {{cpu_ingest}}
