"""Spark jobs that turn bike-share station feeds into a warehouse, KPIs, alerts and rebalancing plans."""

__version__ = "0.1.0"
