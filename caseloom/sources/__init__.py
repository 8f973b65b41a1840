"""Readers and writers: collections, staged files, stored tables and databases."""
