"""Streaming jobs over landed files, with checkpointed progress and idempotent merges."""
