"""Reports on the history of stations and their prices."""
