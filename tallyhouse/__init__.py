"""PySpark jobs for a retail order warehouse, including reports and analytics."""

__version__ = "0.1.0"
