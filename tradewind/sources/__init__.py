"""Readers for landed market data, with fixed schemas."""
