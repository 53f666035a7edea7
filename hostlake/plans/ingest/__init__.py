"""Ingestion from the landing zone to the lake: full loads, cursor-based incremental loads, layouts and dry runs."""
