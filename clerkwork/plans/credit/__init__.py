"""Credit models: a loan repayment classifier and a loan amount regressor."""
