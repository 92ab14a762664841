"""Catalog definitions and the physical layout of stored tables."""
