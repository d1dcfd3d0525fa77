"""Retail analytics: transformations from a DataFrame of invoice lines to result tables."""
