"""Spark jobs that turn raw weather, order, freight, survey and session data into reports."""

__version__ = "0.1.0"
