"""Data mining jobs: entity resolution, market basket and product graph analysis, and order anomaly detection."""
