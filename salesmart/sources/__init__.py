"""Data sources and sinks: files, tables, databases, topics and the market-data service."""
