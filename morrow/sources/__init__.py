"""Landing zone readers, and storage for the tables and CSV files that jobs write."""
