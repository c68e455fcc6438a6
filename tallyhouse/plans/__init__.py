"""Scheduled jobs: load, backup, build, report, export and refresh."""
