"""Multi-entity financial planning and analysis on PySpark."""

__version__ = "0.1.0"
