"""Relational operators that handle data skew."""
