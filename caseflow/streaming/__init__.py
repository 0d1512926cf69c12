"""Structured Streaming versions of the line-list reports."""
