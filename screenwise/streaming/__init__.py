"""Structured Streaming jobs: scoring topics with checkpoints, quarantine, stateful counts."""
