"""Streaming jobs: operators run over unbounded sources with checkpoints."""
