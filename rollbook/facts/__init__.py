"""Fact table loads and their shared lookups.

Each fact row has a surrogate key per dimension, or -1 if no member matched. It also stores the
corresponding ids and standard codes, which are cheap in Parquet and let reports avoid joins.
"""
