"""Aggregate functions for pre-aggregated counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum ``count_col`` over matching rows, like a weighted ``count_if``; 0 if none match."""
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))
