"""Statistical models fitted on the daily table."""
