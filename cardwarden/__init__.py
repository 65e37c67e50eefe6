"""Incremental loads and fraud reporting for a bank's card data warehouse."""

__version__ = "0.1.0"
