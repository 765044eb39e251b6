"""Structured Streaming jobs over survey files as they arrive."""
