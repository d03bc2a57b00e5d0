"""Data quality checks and profiling for the export, order topic and warehouse, including issues a load would mask."""
