"""Structured Streaming jobs over arriving manifesto lines."""
