"""LLM training data preparation: filtering, deduplication, data mixing and tokenization.

Operators take and return DataFrames. They read only the columns listed in their docstrings, so
extra input columns never cause name collisions. Nothing else in linkmill depends on this package.
"""
