"""Structured Streaming jobs that process all data landed since their last run, then stop.

Data arrives weeks late and backfills can be arbitrarily old, so no watermark is safe.
State is therefore kept in the store's tables rather than in executor memory: each micro-batch is
merged into them, and only the affected keys are recomputed.
"""
