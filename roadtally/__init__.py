"""Road traffic counts on Spark: from delivered bulletins to marts, forecasts and dashboard tables."""

__version__ = "0.1.0"
