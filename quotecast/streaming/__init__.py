"""Structured Streaming jobs: continuous ingest and scoring, restartable from checkpoints.

Each job keeps its progress in a checkpoint folder and writes every micro-batch
idempotently (a replayed batch overwrites exactly what its first attempt wrote),
so a restart after a stop loses nothing and doubles nothing.
"""
