"""File ingestion: arrival checks, CSV parsing and exactly-once loading."""
