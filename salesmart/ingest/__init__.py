"""Ingest uploaded files and messages into the landing zone, the staging zone and database tables."""
