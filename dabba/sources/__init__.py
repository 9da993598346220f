"""Table schemas, scans and writers."""
