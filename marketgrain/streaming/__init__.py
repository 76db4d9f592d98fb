"""Structured Streaming jobs that update tables incrementally.

Results are independent of micro-batch boundaries and arrival order, and late data is never dropped. Each job resumes
from its checkpoint, and batches replayed after a restart are not double-counted.
"""
