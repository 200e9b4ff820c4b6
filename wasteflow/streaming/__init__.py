"""Structured Streaming forms of the framing, processing, state and session jobs."""
