"""Reports, data-quality checks and models over the loaded tables."""
