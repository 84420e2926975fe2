"""Data quality checks for the training and scoring data of the credit and bot models."""
