"""Parse and clean the raw log and load it into the staging table."""
