"""Readers and writers for declared tables, the versioned store, scratch storage, CSV, JSON and SQL."""
