"""End-to-end jobs, composed from the staging, warehouse, quality and risk steps."""
