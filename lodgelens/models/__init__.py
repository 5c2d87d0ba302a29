"""Models trained on listings, calendars and reviews."""
