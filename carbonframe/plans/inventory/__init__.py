"""Emissions by sector and gas: current figures, conversions, rollups and wide-format tables."""
