"""Machine learning models for order lines. Each is persisted after fitting and evaluated on held-out data."""
