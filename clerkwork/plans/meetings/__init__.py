"""Calendar export pipelines: loading, cleaning, rosters and collaboration analysis."""
