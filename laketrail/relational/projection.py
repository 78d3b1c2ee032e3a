"""Projection helpers for expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, preventing downstream filters and joins from re-evaluating them.

    Catalyst pushes a filter below a projection by inlining the column's full expression, and every
    join adds such a null filter. A generator blocks this pushdown, so the columns are emitted by
    a single-row generator, which still supports whole-stage code generation.
    """
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_cols = [name for name in frame.columns if name not in columns]
    return frame.select(*passthrough_cols, F.inline(F.array(struct_col)))
