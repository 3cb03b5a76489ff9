"""Sources and sinks: typed scans, writes, catalog registration and ingest jobs."""
