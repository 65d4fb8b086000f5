"""Forecast evaluation: error metrics, quality gates and training run analysis.

These work on any scored rows (``model_version``, ``target``, ``station_id``, ``station_name``, ``canton``,
``actual``, ``predicted``), whether they come from the archive of past forecasts or from a newly trained model.
"""
