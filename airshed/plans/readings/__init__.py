"""Analyses of individual readings, before aggregation to daily means."""
