"""Imputation and forecasting models, fitted with aggregations and applied with joins."""
