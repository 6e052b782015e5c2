"""Structured Streaming jobs that incrementally process incoming files and samples."""
