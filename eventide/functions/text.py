"""Text decoding and tokenizing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def utf8_text(binary: Column) -> Column:
    """Decode UTF-8 bytes; invalid sequences become U+FFFD, nothing is trimmed."""
    return F.make_valid_utf8(binary.cast("string"))


def space_tokens(text: Column) -> Column:
    """Tokens of ``text`` split at every single space, as an array.

    Trailing spaces are removed first and a non-empty text made only of
    spaces gives no token. Two spaces give an empty token, a leading space a
    leading empty token, and an empty text one empty token. Tabs and other
    characters stay inside tokens.
    """
    trimmed = F.rtrim(text)
    only_spaces = (F.length(text) > 0) & (F.length(trimmed) == 0)
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1))
