"""Data sources and sinks: table definitions, landed files and fetched responses."""
