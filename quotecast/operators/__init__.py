"""DataFrame -> DataFrame operators of the price-series service."""
