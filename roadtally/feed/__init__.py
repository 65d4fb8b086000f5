"""Batch jobs on the live feed, where values may arrive late, be duplicated or be revised repeatedly."""
