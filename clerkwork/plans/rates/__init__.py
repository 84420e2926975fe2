"""Validate daily exchange-rate sheets, convert them to CSV and maintain the rate tables."""
