"""Ingest delivered CSV feeds into staging tables as strings, with lineage columns."""
