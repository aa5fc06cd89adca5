"""Readers and writers: the JSON feed, input tables, snapshots and committed output tables."""
