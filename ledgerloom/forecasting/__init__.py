"""Distributed forecasting of monthly time series.

Histories, features, rule-based forecasts, scores, weights and prediction intervals are Spark expressions. Only the
three model fits run in Python, using NumPy on Arrow batches of series that Spark distributes across the cluster.
"""
