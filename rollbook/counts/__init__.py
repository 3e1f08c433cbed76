"""Student count facts for federal reports: fifteen populations in one table.

Each load overwrites its own fact type for ``school_year``, or for all years if none is given, and
returns the rows written. See ``Run.start`` for the ``options`` accepted by the ``load_`` functions.
"""
