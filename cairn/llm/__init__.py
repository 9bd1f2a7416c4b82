"""Preparing text and vectors for training language models: filtering,
near-duplicate removal, token counts, mixing, packing, sharding and search.

Operators take and return DataFrames. ``cairn.llm.jobs`` binds them to a folder
of Parquet tables.
"""
