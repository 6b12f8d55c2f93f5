"""The batch jobs as restartable Structured Streaming queries.

Each query keeps its progress (and, where it deduplicates, the keys it has
seen) in a checkpoint folder, and writes through a sink that commits each
micro-batch exactly once, so a query stopped at any point and started again
from the same checkpoint neither loses nor repeats a row.
"""
