"""Structured Streaming jobs that load topics into tables with exactly-once semantics across restarts."""
