"""Batch jobs that read from sources and write to the warehouse."""
