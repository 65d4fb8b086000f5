"""Network-wide analyses: freight, road usage, seasonal shapes and distributions."""
