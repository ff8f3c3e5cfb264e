"""Data sources and sinks: files, topics, lake tables, warehouse and database."""
