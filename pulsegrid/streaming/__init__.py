"""Structured Streaming forms of the continuous reports."""
