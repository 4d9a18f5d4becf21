"""Data sources and sinks: ledgers, extract lines, reviews and catalog tables."""
