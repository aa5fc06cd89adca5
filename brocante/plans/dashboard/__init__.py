"""Jobs that build the dashboard panels."""
