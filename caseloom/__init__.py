"""Spark jobs that turn case-management documents into warehouse tables, marts and reports."""

__version__ = "0.1.0"
