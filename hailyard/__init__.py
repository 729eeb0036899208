"""Hailyard: loads, models, reports and streams for taxi and bike-share data, built on Spark."""

__version__ = "0.1.0"
