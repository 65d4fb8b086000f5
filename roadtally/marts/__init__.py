"""Staging tables and data marts built from the raw layer."""
