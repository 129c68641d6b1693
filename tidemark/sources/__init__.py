"""Table readers with explicit schemas, log-line parsing and file formats."""
