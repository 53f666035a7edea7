"""Data quality checks for rejected, missing, duplicate, late and inconsistent telemetry."""
