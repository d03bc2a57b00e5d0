"""Build, maintain and analyse a sales warehouse and a market-data store with PySpark."""

__version__ = "0.1.0"
