"""Fetch, verify and audit delivered files."""
