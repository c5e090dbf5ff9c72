"""Derived tables: how each is computed from the source tables and how it is refreshed."""
