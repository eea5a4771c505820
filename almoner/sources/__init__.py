"""I/O for CSV files, stored tables and the shared scratch folder."""
