"""Data provenance: usage, export and retraction of data sources."""
