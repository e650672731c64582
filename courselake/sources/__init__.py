"""Sources and sinks: lake tables, text dumps, JDBC extracts, catalog registration and ingest."""
