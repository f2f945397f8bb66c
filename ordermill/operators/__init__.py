"""DataFrame operators not built into Spark: validated writes and skew-tolerant grouped operations."""
