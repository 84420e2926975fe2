"""Crawls of a paginated location catalogue: validate the crawls, rank locations and keep them up to date."""
