"""Structured Streaming jobs over the account update feed."""
