"""Structured Streaming jobs over landed pages, records, events and the execution log."""
