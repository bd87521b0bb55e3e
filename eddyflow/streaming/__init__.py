"""Structured Streaming pieces: sinks, stateful processors and restartable jobs."""
