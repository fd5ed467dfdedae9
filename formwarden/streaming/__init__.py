"""Structured Streaming jobs: continuous ingest, registration and live alerts.

Every job reads an append-only folder as a file stream with an explicit
schema, processes each micro-batch with foreachBatch and keeps its progress
in a checkpoint folder. Sinks are partitioned by micro-batch id and each
batch replaces only its own partitions, so a batch replayed after a failure
rewrites the same rows: restarts neither lose nor duplicate rows.
"""
