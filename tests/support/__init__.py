"""Helpers for building small test datasets and comparing results."""
