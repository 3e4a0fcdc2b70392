"""Structured Streaming jobs that incrementally update persisted tables and resume after a restart."""
