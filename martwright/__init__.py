"""Build a validated dimensional warehouse from raw operational feeds with Spark."""

__version__ = "0.2.0"
