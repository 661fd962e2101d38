"""Small queries for exploring the data and for use as starting points for new reports."""
