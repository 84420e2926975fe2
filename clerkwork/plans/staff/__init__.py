"""Appends to the staff table and the tables derived from its inserts."""
