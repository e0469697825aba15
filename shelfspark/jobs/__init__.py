"""Batch jobs that write the history, its derived tables and the report."""
