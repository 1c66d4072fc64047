"""Read-only reports: dashboard pages, outages, fleet statistics, data quality and freshness."""
