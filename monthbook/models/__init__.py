"""Predictive baselines. Each model holds out test data and returns its predictions alongside the actual values."""
