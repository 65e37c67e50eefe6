"""Models that score transactions, clients and cities."""
