"""Transformations that take and return DataFrames without writing tables.

Building blocks that are robust to key skew: ``series``, ``gaps``, ``runs``, ``intervals``,
``ranks``, ``joins``, ``spine``, ``date_ranges`` and ``components``.
The other modules are the analyses built from them.
"""
