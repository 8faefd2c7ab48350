"""Validate source packages and load them into typed tables."""
