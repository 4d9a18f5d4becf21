"""Matching rules beyond the standard passes. All take unioned ledgers and count duplicates once."""
