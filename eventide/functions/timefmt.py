"""Rendering event times as local wall-clock text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"


def local_time_text(epoch_ms: Column, zone: str = "Asia/Shanghai",
                    fmt: str = WALL_CLOCK) -> Column:
    """Epoch milliseconds shown as wall-clock text in ``zone``.

    The instant is built as a zone-less UTC wall clock and converted, so the
    result does not depend on the session time zone. Milliseconds are cut
    off by the format, not rounded.
    """
    utc_wall = F.timestamp_add("MILLISECOND", epoch_ms,
                               F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.date_format(local, fmt)
