"""Structured Streaming over the arriving feed lines."""
