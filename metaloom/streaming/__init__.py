"""Structured Streaming forms of the run archive and the stale-table watch."""
