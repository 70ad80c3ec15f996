"""Ingest, load, audit and analyse candidate-level election results on Apache Spark."""

__version__ = "0.1.0"
