"""Structured Streaming versions of the ledger and change-feed jobs."""
