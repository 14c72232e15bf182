"""Statistical models of injuries, prices and locations."""
