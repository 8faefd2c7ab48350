"""Reduction targets: progress, pathways, plausibility checks and inheritance."""
