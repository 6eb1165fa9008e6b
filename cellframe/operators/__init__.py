"""Transformations on DataFrames and tensors."""
