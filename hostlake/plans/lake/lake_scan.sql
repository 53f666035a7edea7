SELECT * FROM {{parquet_sink}}
WHERE ts >= TIMESTAMPTZ '2025-03-10 06:00:00+00' AND ts < TIMESTAMPTZ '2025-03-11 06:00:00+00'
