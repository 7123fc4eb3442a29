"""Structured Streaming jobs: the restartable batched run and live application lists."""
