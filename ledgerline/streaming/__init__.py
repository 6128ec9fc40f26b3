"""Structured Streaming versions of the ledger and run-history jobs."""
