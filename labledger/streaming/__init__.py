"""Structured Streaming forms of the write, audit and queue jobs."""
