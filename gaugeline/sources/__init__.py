"""Data sources: tables and files for batch reads, and feeds for streaming jobs."""
