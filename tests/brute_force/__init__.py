"""Naive single-machine reference implementations that share no code with the library."""
