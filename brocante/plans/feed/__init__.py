"""Jobs that read, write and validate the JSON feed."""
