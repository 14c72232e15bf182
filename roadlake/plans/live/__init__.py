"""Entry points that run streaming jobs over all available input, and reports on the alert topic."""
