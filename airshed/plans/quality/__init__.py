"""Data quality checks for raw files, feeds and sensors."""
