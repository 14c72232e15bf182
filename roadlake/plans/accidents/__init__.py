"""Reports on the four accident files."""
