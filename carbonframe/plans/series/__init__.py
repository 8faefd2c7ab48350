"""Trends, ratios and geographic rollups of annual totals, population, GDP and energy use."""
