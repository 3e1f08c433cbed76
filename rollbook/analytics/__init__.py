"""Longitudinal analytics: iterative algorithms, approximate aggregations and machine learning."""
