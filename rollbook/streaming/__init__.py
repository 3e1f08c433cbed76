"""Streaming jobs that update tables incrementally as files arrive.

Rows can arrive months late and must never be dropped, so a watermark could never evict state.
State is therefore stored in the warehouse, where each micro-batch appends only its changes.
"""
