"""Structured Streaming jobs that process the webhook and request feeds."""
