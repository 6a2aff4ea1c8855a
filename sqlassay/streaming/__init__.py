"""Structured Streaming jobs that resume from a checkpoint without losing or duplicating rows."""
