"""Data quality rules, audits and scores."""
