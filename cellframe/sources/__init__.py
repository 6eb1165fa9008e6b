"""Utilities for reading input tables, parsing array literals and writing job outputs."""
