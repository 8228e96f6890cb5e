"""Migrate a medical practice's records and files between systems using Spark."""

__version__ = "0.1.0"
