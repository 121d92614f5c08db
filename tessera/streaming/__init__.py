"""Structured Streaming jobs: checkpointed, restartable, with declared schemas."""
