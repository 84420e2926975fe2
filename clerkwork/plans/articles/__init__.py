"""Daily lookups and copies of the articles warehouse table."""
