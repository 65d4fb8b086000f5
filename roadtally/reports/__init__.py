"""Datasets for reports and dashboards. Visualization is left to downstream tools."""
