"""Reusable building blocks the warehouse plans are composed of."""
