"""Structured Streaming jobs over landing folders: the fact and account loads
batch by batch, the customer feed parse, and closed daily totals per type."""
