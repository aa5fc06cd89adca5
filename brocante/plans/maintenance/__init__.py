"""Jobs that validate, compact and update stored output."""
