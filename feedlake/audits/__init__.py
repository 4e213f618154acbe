"""Read-only data quality checks for the feed, the log and the archive."""
