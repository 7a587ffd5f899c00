"""Sources: measurement histories, raw topic exports and live topics."""
