"""Road-accident analytics on Spark: dashboards, severity models, collision records and live feeds."""

__version__ = "0.1.0"
