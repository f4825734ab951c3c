"""Structured Streaming jobs: durable, checkpointed, and restartable without double counting."""
