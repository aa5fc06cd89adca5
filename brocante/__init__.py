"""Marketplace interaction analytics on Spark: streaming window aggregates, an interaction graph and KPIs."""

__version__ = "0.1.0"
