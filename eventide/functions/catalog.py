"""Cleaning and validation of product catalog CSV lines.

A catalog line is ``product_id,product_name,aisle_id,department_id``. Names
may be quoted, contain commas, use a doubled quote for a quote, and carry the
three characters ``\\""`` which the loader deletes before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

HEADER_PREFIX = "product_id"
# The three characters backslash, quote, quote that the loader deletes.
DELETED_SEQUENCE = '\\""'
NAME_LIMIT = 200

# One CSV field after the line start or a comma: a quoted field (doubled
# quotes inside) or a run of characters without commas or quotes. Repeats are
# possessive: they never give characters back, so long fields need no deep stack.
_FIELD = r'(?:^|,)("(?:[^"]|"")*+"|[^,"]*+)'
_WELL_FORMED = r'^(?:"(?:[^"]|"")*+"|[^,"]*+)(?:,(?:"(?:[^"]|"")*+"|[^,"]*+))*+\z'
_INT32 = r"^-?[0-9]+\z"


def strip_cr(value: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(value, "\r$", "")


def is_header(line: Column) -> Column:
    return line.startswith(HEADER_PREFIX)


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line as an array of strings, quotes resolved.

    Lines whose quoting is not well formed give null.
    """
    raw = F.regexp_extract_all(line, F.lit(_FIELD), 1)
    fields = F.transform(
        raw,
        lambda f: F.when(f.startswith('"'),
                         F.regexp_replace(F.substring(f, 2, F.length(f) - 2).cast("string"),
                                          '""', '"')).otherwise(f))
    return F.when(line.rlike(_WELL_FORMED), fields)


def int32(text: Column) -> Column:
    """A 32-bit integer written with digits only (optional minus), else null."""
    return F.when(text.rlike(_INT32), text.try_cast("int"))


def catalog_parse(value: Column) -> dict[str, Column]:
    """Columns describing one raw catalog line.

    ``skip`` marks headers and empty lines, ``reason`` is null for a valid
    line and names the first failed check otherwise.
    """
    line = strip_cr(value)
    cleaned = F.replace(line, F.lit(DELETED_SEQUENCE), F.lit(""))
    fields = csv_fields(cleaned)
    pid, name, aisle, dept = (F.get(fields, i) for i in range(4))
    skip = is_header(line) | (F.length(line) == 0)
    reason = (F.when(fields.isNull(), F.lit("malformed quoting"))
              .when(F.size(fields) != 4, F.concat(F.lit("expected 4 fields, found "),
                                                  F.size(fields).cast("string")))
              .when(int32(pid).isNull(), F.lit("product_id is not an integer"))
              .when(int32(aisle).isNull(), F.lit("aisle_id is not an integer"))
              .when(int32(dept).isNull(), F.lit("department_id is not an integer"))
              .when(F.char_length(name) > NAME_LIMIT,
                    F.lit(f"product_name longer than {NAME_LIMIT} characters")))
    return {
        "skip": skip,
        "reason": reason,
        "product_id": int32(pid),
        "product_name": name,
        "aisle_id": int32(aisle),
        "department_id": int32(dept),
    }
