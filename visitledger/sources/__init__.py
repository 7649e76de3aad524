"""Schemas, readers, writers and checkpointing for restartable jobs."""
