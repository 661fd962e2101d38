"""Data quality checks for the feeds and stored tables. Checks never modify the data they inspect."""
