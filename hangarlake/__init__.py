"""A Spark data lake for aircraft damage reports, staged documents and flight statistics."""

__version__ = "0.1.0"
