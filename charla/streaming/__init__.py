"""Structured Streaming jobs: each keeps its progress in a checkpoint, so a
stopped query restarts where it left off without losing or doubling rows."""
