"""Watermarks, state management and query startup for Structured Streaming."""
