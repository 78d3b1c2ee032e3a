"""Iterative graph algorithms built from joins and aggregations.

A graph is a DataFrame of distinct edges with columns ``src`` and ``dst``. It is scanned several
times, so materialize it first. Algorithms run to convergence with no depth limit. Only counts are
collected to the driver, and every iteration is written to the shared scratch directory.
"""
