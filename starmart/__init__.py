"""PySpark jobs for a music-streaming service's star-schema warehouse."""

__version__ = "0.1.0"
