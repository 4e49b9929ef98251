"""Structured Streaming jobs that recover from restarts without losing or duplicating rows.

No job sets a watermark, because readings can arrive months late and must still be processed.
State is kept either in Spark's state store, keyed so that no single meter creates a hot key, or in
tables that each micro-batch reads with the same skew-resistant operators as the batch jobs.
"""
