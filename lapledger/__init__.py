"""Scorekeeping and analytics for time-trial leagues on Apache Spark."""

__version__ = "0.1.0"
