"""Structured Streaming versions of the scorecard jobs and their restart-safe result tables."""
