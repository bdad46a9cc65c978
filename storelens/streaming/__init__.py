"""Structured Streaming jobs over landed purchase deliveries, with a
per-transaction ledger that applies corrections and re-sent rows exactly once."""
