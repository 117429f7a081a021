"""Wakeline: clean, store and analyse AIS ship telemetry on Apache Spark."""

__version__ = "0.1.0"
