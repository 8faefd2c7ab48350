"""Structured Streaming jobs that incrementally update result tables as files arrive.

Rows may arrive months late and must still be included, so no job sets a watermark. Results depend
only on which rows have arrived, never on arrival order or micro-batch boundaries.
"""
