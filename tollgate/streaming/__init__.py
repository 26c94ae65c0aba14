"""Structured Streaming jobs: the request handler as a long-running service."""
