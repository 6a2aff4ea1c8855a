"""Operators that turn a raw text corpus into training data for a language model. No other package depends on them."""
