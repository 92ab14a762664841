"""Group membership history derived from event sequences."""
