"""Structured Streaming jobs over arriving receipt lines and tax reports."""
