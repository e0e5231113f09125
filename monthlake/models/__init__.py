"""Forecasting, segmentation and prediction models fitted from Spark aggregates."""
