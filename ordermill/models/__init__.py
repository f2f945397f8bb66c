"""Forecasting, prediction, segmentation and recommendation models.

Each model is trained only on data before a cutoff and evaluated on the holdout period after it. It publishes
its `predictions` and `evaluation` as a single version in an output store.
"""
