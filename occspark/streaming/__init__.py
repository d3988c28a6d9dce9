"""Structured Streaming jobs: the split as downloads arrive, and a live ledger view."""
