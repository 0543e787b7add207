"""Batch jobs that build, publish and maintain the daily table and write the report."""
