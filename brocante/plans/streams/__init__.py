"""Streaming jobs that process the recorded interactions."""
