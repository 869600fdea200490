"""Structured Streaming runtime: sinks with exactly-once restarts, finite replays,
and keyed state functions for per-record running aggregates."""
