"""Batch and streaming card number masking, and safe publishing of the results."""
