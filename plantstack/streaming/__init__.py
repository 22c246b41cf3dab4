"""Incrementally maintained tables that handle late and duplicate rows."""
