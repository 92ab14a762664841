"""Readers for delivered files, and readers and writers for tables."""
