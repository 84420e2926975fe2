"""Tree models for tabular data: input validation, feature preparation, tuning, scoring and explainability."""
