"""The star schema and the merges that keep it up to date."""
