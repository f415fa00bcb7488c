"""Retail demand analytics on Spark: from raw sales to forecasts and planning answers."""

__version__ = "0.1.0"
