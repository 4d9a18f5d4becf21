"""Streaming jobs that incrementally update tables as ledger rows arrive.

No job uses a watermark, because late rows must never be dropped. Each job can be stopped at any
point and restarted against the same database.
"""
