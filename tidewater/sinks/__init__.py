"""Sinks: replay-safe Parquet tables for batch and streaming jobs."""

__all__ = []
