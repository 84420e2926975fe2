"""Bot detection: classify sessions as bot or human."""
