"""Spark session utilities: configuration, scratch storage and concurrent actions."""
