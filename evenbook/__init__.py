"""Evenbook: reconciliation of card-payment ledgers on Apache Spark."""

__version__ = "0.1.0"
