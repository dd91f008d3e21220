"""Operators that prepare web documents for training language models."""
