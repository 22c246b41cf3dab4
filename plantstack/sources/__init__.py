"""Readers and writers for input tables, stored pages, CSV snapshots and job output tables."""
