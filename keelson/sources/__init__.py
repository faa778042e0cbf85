"""Table readers, landed-file parsing and table storage."""
