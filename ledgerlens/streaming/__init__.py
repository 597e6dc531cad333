"""Structured Streaming ingestion of the JSON-lines ledger feed."""
