"""Structured Streaming jobs: file and topic streams, checkpointed sinks."""
