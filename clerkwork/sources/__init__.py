"""Readers for tables, calendars, files, workbooks, XML and JSON documents, paginated APIs and databases."""
