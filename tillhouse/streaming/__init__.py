"""Structured Streaming jobs. Each commits every micro-batch exactly once, even across restarts."""
