"""Readers for source tables and storage for derived tables."""
