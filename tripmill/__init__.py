"""Ingest, clean, load and analyse monthly taxi and for-hire trip feeds with Spark."""

__version__ = "0.1.0"
