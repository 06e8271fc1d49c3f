"""The analyses, as functions from DataFrames to a DataFrame, grouped by who uses them."""
