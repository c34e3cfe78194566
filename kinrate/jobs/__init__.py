"""End-to-end batch jobs for file ingestion, reporting and table maintenance."""
