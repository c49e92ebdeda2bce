"""Operators over vocabulary, catalog and fact DataFrames."""
