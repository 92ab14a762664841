"""Load CSV logs of group create, join and leave events into a Data Vault and build reports."""

__version__ = "0.1.0"
