"""Writers: partitioned result tables, CSV exports and the history table."""
