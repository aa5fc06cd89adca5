"""Analyses of the interaction graph."""
