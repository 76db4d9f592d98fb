"""Source data quality checks. They need no model and never fail on bad data, so they can diagnose a failed build."""
