"""Market data: ingestion, history and analysis of five-minute bars and company records."""
