"""Data profiling, constraint checks and audits for staging and the vault."""
