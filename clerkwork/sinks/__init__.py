"""Writers for tables (overwrite, append and merge), CSV files and databases."""
