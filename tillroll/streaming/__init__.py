"""Structured Streaming jobs over the web-shop feed."""
