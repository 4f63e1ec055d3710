"""The star-schema warehouse: six dimensions, three facts, three views and their checks."""
