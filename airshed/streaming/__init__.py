"""Structured Streaming jobs.

Each module provides ``start``, which launches the job and returns its query, and ``read``, which reads its
output. Every job can be stopped at any time and restarted from the same checkpoint without losing or
duplicating rows, and its result does not depend on micro-batch boundaries.
"""
