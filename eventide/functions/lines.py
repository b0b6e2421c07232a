"""Parsing of the two socket line formats.

Purchase lines are ``user_id,product_id[,ignored...]``. Timed lines are
``<epoch ms> <key>[ ignored...]``. Neither is trimmed: a field with spaces
around it is not a valid id, and a doubled space gives an empty token.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_DIGITS = r"^[0-9]+\z"
# The last millisecond that a timestamp can hold.
LAST_MS = 9_223_372_036_854_775


def _field(value: Column, sep: str, index: int) -> Column:
    """Field ``index`` (0 or 1) of ``value`` split at ``sep``.

    Only the text up to the wanted field is scanned, so long trailing notes
    are never split into arrays.
    """
    if index == 0:
        return F.substring_index(value, sep, 1)
    return F.substring_index(F.substring_index(value, sep, 2), sep, -1)


def purchase_fields(value: Column) -> tuple[Column, Column, Column]:
    """(user_id, product_id, ok) of a purchase line.

    The line is split on every comma. It is valid when it has at least two
    fields, field 0 is non-empty and field 1 is non-empty ASCII digits;
    further fields are ignored.
    """
    user = _field(value, ",", 0)
    product = _field(value, ",", 1)
    ok = (F.instr(value, ",") > 0) & (F.length(user) > 0) & product.rlike(_DIGITS)
    return user, product, F.coalesce(ok, F.lit(False))


def timed_fields(value: Column) -> tuple[Column, Column, Column]:
    """(event_ms, key, ok) of a timed line.

    The line is split at every single space. Token 0 must be an unsigned
    base-10 integer within the range of timestamps and token 1 must be
    non-empty.
    """
    t0 = _field(value, " ", 0)
    key = F.when(F.instr(value, " ") > 0, _field(value, " ", 1))
    event_ms = F.when(t0.rlike(_DIGITS), t0.try_cast("bigint"))
    ok = (event_ms <= LAST_MS) & (F.length(key) > 0)
    return event_ms, key, F.coalesce(ok, F.lit(False))


def decimal_int(text: Column) -> Column:
    """The int whose canonical decimal text equals ``text``, else null.

    Lets a digits-only field be joined to an integer key on the integer
    (cheap to hash and compare) while "013" still matches no id 13.
    """
    canonical = text.rlike(r"^(0|[1-9][0-9]{0,9})\z")
    return F.when(canonical, text.try_cast("int"))
