"""Data sources and sinks: meter text files, input tables and job output tables."""
