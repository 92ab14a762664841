"""Predictive models of member and group behaviour."""
