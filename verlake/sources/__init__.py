"""Readers for landed feed pulls and stored tables."""
