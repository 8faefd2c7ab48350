"""Queries on the containment hierarchy of places."""
