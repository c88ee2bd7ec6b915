"""Structured Streaming jobs: notice intake, stateful deduplication, changelogs."""
