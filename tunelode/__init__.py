"""Spark jobs for music catalogues and listening histories."""

__version__ = "0.1.0"
