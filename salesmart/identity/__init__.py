"""Entity resolution for customers and products that have multiple ids in the dimension tables."""
