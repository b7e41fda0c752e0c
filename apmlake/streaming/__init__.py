"""Structured Streaming jobs over metric points, events and violations."""
