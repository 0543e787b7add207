"""Dashboard tables: filters, maps, trends, statistics, rankings and findings."""
