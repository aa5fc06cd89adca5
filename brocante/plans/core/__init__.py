"""Batch jobs for the core tables: events, windows, vertices, edges and KPIs."""
