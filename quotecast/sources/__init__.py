"""Readers of the stored tables, quote payload parsing, fetching and the sinks."""
