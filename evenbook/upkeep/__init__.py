"""Maintenance jobs for the reconciliation tables: ingestion, validation, correction and repair."""
