"""Reusable DataFrame operators for building jobs.

All operators handle data skew. Groups are partially aggregated before the shuffle, so the data a
task receives per key is bounded by the number of calendar dates, not by the key's row count.
"""
