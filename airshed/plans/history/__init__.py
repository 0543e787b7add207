"""Day-to-day and year-over-year air quality analyses per location."""
