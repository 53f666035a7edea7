"""Structured Streaming jobs: the ingest pipeline and the monitors that keep result tables up to date.

Hosts can go offline and deliver data hours later, so late rows are dropped only when explicitly configured.
Every job checkpoints its state and resumes from that checkpoint.
"""
