"""Structured Streaming jobs over arriving dealer-quote files."""
