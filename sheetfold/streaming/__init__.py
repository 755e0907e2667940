"""Structured Streaming jobs that keep per-key state as an upserted, versioned table."""
