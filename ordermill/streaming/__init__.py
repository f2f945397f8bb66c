"""Structured Streaming jobs that incrementally update a store's tables.

Requests and payments can arrive weeks late and must still be processed, so no job sets a watermark.
Instead, per-key state is kept small and stored in RocksDB rather than on the heap.
"""
