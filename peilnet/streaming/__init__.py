"""Structured Streaming jobs over landed files: task statuses, the measurements snapshot and incremental
level additions. All read files with declared schemas, keep their progress in a checkpoint and write each
micro-batch idempotently, so a restart or a replayed batch gives the same tables."""
