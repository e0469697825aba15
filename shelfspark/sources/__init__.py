"""Schemas, input tables, versioned tables, JSON report I/O and workspace utilities."""
