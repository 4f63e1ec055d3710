"""Readers and writers for source tables, databases, lake tables, text files and scratch space."""
