"""Data quality checks on the loaded data: completeness, gap analysis and reconciliation between sources."""
