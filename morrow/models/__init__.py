"""Forecast models and their diagnostics, implemented as DataFrame transformations."""
