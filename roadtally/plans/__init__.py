"""Multi-stage pipelines: stage ordering and resuming interrupted runs."""
