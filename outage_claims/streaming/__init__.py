"""Structured Streaming jobs for tables that arrive continuously."""
