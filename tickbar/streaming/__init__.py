"""Structured Streaming jobs: provisional-then-final bars and the live bar history."""
