"""Structured Streaming jobs over the message topic and the observation table."""
