"""Batch jobs. Each reads from an input path, writes to an output path and is safe to rerun."""
