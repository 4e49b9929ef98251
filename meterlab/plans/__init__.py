"""Rerunnable batch jobs. Each takes input DataFrames and a warehouse, and writes tables."""
