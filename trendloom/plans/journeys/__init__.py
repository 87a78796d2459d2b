"""Reports on user journeys from search to conversion."""
