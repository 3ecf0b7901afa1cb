"""Structured Streaming jobs: order exports arriving as file streams, loaded as they come."""
