"""Approximate dashboard metrics computed from mergeable, bounded-size sketches."""
