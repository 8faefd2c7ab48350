"""Harmonize raw country, subdivision and location lists into a single table of places."""
