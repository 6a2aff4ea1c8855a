"""Lightweight models that use Spark to aggregate training statistics and score data."""
