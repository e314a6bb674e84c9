"""Batch jobs that modify the store. Each job commits its writes atomically."""
