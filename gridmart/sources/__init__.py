"""Readers and writers: input tables, CSV feeds and uploads, stored tables and databases."""
