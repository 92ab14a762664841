"""Conversion and engagement reports on how many users post in a group after joining it."""
