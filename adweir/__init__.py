"""Ingest, clean, aggregate and analyse advertising events with Spark."""

__version__ = "0.1.0"
