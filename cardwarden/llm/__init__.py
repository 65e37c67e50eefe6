"""Preparing language model training data from a document corpus."""
