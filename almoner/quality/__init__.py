"""Data quality checks, result history, and audits of records dropped or modified during loads."""
