"""Structured Streaming jobs. Each can be stopped and resumed without losing or duplicating rows."""
