"""Structured Streaming jobs that keep warehouse tables and alerts current between daily runs."""
