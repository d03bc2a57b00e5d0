"""Full and incremental loads for the star schema, the sales mart and the normalised tables."""
