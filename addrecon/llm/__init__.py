"""Operators that turn a text corpus into training data. No other package imports them."""
