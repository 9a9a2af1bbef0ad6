"""Time helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def epoch_seconds(col, zone: str) -> Column:
    """Unix seconds of the instant at which a wall clock in ``zone`` shows the
    given shop-local ``timestamp_ntz``.

    The wall-clock fields are rebuilt as a zoned timestamp, so the result does
    not depend on the session time zone. A wall time skipped by a
    daylight-saving change is shifted forward by the change; a repeated wall
    time takes the earlier instant. Whole seconds are rounded down. Null stays
    null.
    """
    c = F.col(col) if isinstance(col, str) else col
    zoned = F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                             F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit(zone))
    return F.unix_seconds(zoned)
