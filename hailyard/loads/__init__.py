"""Idempotent batch loads from files and APIs into tables and databases."""
