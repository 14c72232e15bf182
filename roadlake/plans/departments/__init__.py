"""Comparisons of accidents and fuel prices by department."""
