"""Data quality audits for the feeds, the landing zone and the gold tables."""
