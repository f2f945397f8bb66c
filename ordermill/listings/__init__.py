"""Short predefined queries for common lookups, updates and checks, each taking `(spark, data_dir)`.

Each query demonstrates one building block of the larger jobs on full tables.
"""
