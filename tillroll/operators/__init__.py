"""DataFrame -> DataFrame steps of the sales pipeline."""
