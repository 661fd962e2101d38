"""Readers for saved responses and CSV files, and warehouse I/O."""
