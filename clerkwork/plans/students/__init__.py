"""Birth-year cohort analysis of enrolled students."""
