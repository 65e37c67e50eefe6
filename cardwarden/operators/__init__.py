"""Domain-independent, skew-safe DataFrame operators."""
