"""Structured Streaming jobs over the price-request feed."""
