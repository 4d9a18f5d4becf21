"""Reissue and guarantor relationships between cards."""
