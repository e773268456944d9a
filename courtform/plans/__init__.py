"""Batch jobs. Each takes DataFrames as input, writes its tables under an output folder, and is safe to rerun."""
