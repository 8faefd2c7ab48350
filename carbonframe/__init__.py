"""Harmonize, validate, load and analyse greenhouse-gas data with Apache Spark."""

__version__ = "0.1.0"
