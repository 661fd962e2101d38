"""Reusable DataFrame operators for loads, repairs and reports."""
