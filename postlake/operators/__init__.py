"""Transformations from DataFrames to DataFrames. They know nothing of where their input is stored."""
