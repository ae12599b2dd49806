"""Structured Streaming drivers of the pipelines over landed pull files."""
