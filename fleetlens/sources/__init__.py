"""Reading, validating and storing inventory tables."""
