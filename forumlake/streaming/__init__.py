"""Structured Streaming versions of the ingest, dedupe and answer reports.

Every query keeps its progress and state in a checkpoint folder, so it can be
stopped and started again without losing or repeating input. Sources are
folders (or single files) of Parquet that new files arrive in.
"""
