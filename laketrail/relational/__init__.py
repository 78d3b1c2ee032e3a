"""Skew-tolerant joins, windows and projections, independent of the lineage logic."""
