"""Reproducible synthetic shop datasets of any size, for development and load tests."""
