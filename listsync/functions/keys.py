"""Sort keys as comparable structs.

Spark orders a struct field by field with nulls first. Putting a null flag
before each value turns that into "ascending, nulls last" (or, with a
not-null flag and ``max``, "descending, nulls last"), so that ``min``,
``max``, ``max_by`` and ``sort_array`` over these structs pick rows in the
documented order.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def asc_nulls_last(*cols) -> Column:
    """A struct whose natural (ascending) order is the columns ascending,
    nulls last. Its minimum is the first row."""
    fields = []
    for i, c in enumerate(_cols(cols)):
        fields += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)


def desc_nulls_last(*cols) -> Column:
    """A struct whose maximum is the first row by the columns descending,
    nulls last."""
    fields = []
    for i, c in enumerate(_cols(cols)):
        fields += [c.isNotNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)
