"""Structured Streaming jobs and message helpers."""
