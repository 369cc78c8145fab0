"""Spark jobs that turn sign-up traffic into a member table, an event log and reports."""

__version__ = "0.1.0"
