"""Analytical queries over the company registry's history and snapshots."""
