"""Temporal operators, vault loaders, marts and data checks over DataFrames."""
