"""Structured Streaming loaders and continuously maintained models."""
