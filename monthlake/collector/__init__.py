"""Downstream consumers of the lake: load, validate and price exported data."""
