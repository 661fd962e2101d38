"""Idempotent jobs that load feeds and supplementary files into the warehouse."""
