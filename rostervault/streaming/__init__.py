"""Structured Streaming jobs that incrementally update staging, the vault and live reports."""
