"""Data lake pipeline stages, from formatting to search indexing."""
