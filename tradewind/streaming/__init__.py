"""Structured Streaming jobs over landing folders of polls, orders, history and requests."""
