"""Turning arrays into rows.

Spark infers a filter `size(array) > 0` from a plain explode or inline and
pushes it below the projection that computes the array, where it repeats the
whole computation (for request bodies, the JSON parse) inside the filter. The
outer generators carry no such filter, so these helpers use them and drop the
padding row an empty or null array produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_values(df: DataFrame, **values) -> DataFrame:
    """Add columns that are computed once per row, however often later steps and filters use them."""
    return df.select(*df.columns, F.inline_outer(F.array(F.struct(*[value.alias(name) for name, value in values.items()]))))


def explode_indexed(df: DataFrame, array, keep, pos: str = "pos", item: str = "item") -> DataFrame:
    """One row per element: the keep columns, the 0-based position and the element."""
    arr = F.col(array) if isinstance(array, str) else array
    tagged = F.transform(arr, lambda x, i: F.struct(i.cast("int").alias(pos), x.alias(item)))
    return df.select(*keep, F.inline_outer(tagged)).where(F.col(pos).isNotNull())


def inline_rows(df: DataFrame, array, keep) -> DataFrame:
    """One row per struct element with the struct's fields as columns."""
    arr = F.col(array) if isinstance(array, str) else array
    rows = explode_indexed(df, arr, keep, pos="_pos", item="_item")
    fields = df.select(arr.alias("_a")).schema["_a"].dataType.elementType.fieldNames()
    return rows.select(*keep, *[F.col("_item")[f].alias(f) for f in fields])

