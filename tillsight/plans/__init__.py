"""Batch jobs. Each takes input tables and an output directory, writes its results there, and logs a summary."""
