"""Structured Streaming over the claims feed."""
