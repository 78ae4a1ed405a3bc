"""Structured Streaming versions of the intake, posting, statistics and
rate-limit jobs.

Each stream reads a table's files as they land and keeps its progress in a
checkpoint folder. Micro-batches are written with their batch id as run id, so
a batch replayed after a restart rewrites its own rows instead of adding them
twice.
"""
