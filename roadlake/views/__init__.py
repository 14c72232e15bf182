"""Views derived from the raw tables and shared by jobs and reports."""
