"""The feature string published per user.

A histogram is a list of ``(attr, value, cnt)`` entries. Its feature string
lists each attribute, sorted as text, as ``attr|value_cnt,value_cnt`` with the
pairs sorted by value as text, and joins the attribute parts with U+0001.
Separators inside values are not escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Separator between attribute parts, between pairs, and inside a pair.
PART_SEPARATOR = "\u0001"
PAIR_SEPARATOR = ","
ATTR_SEPARATOR = "|"
COUNT_SEPARATOR = "_"


def encode_histogram(entries: Column) -> Column:
    """Feature string of an ``array<struct<attr, value, cnt>>`` column.

    Entries with a null attr, value or cnt are left out, and so is an attr
    with no remaining entry; when nothing remains the result is "". Each
    attr's pairs are sorted once and joined in one go.
    """
    kept = F.filter(entries, lambda e: e["attr"].isNotNull() & e["value"].isNotNull() & e["cnt"].isNotNull())

    def part(attr: Column) -> Column:
        own = F.sort_array(F.filter(kept, lambda e: e["attr"] == attr))
        pairs = F.transform(own, lambda e: F.concat(e["value"], F.lit(COUNT_SEPARATOR), e["cnt"].cast("string")))
        return F.concat(attr, F.lit(ATTR_SEPARATOR), F.array_join(pairs, PAIR_SEPARATOR))

    attrs = F.sort_array(F.array_distinct(F.transform(kept, lambda e: e["attr"])))
    return F.array_join(F.transform(attrs, part), PART_SEPARATOR)


def encode_combinations(rows: Column, attrs: list[str]) -> Column:
    """Feature string of an ``array<struct<attrs..., cnt>>`` column: counted combinations of attribute values.

    Gives the string of :func:`encode_histogram` for the counts of each single
    value. Per attribute the rows are sorted by value, and neighbours with the
    same value are added up, so no row per value is needed before.
    """
    def pair(s: Column) -> Column:
        return F.concat(s["value"], F.lit(COUNT_SEPARATOR), s["cnt"].cast("string"))

    def state(text: Column, value: Column, cnt: Column) -> Column:
        return F.struct(text.alias("text"), value.alias("value"), cnt.alias("cnt"))

    def add(s: Column, e: Column) -> Column:
        before = F.when(s["value"].isNull(), F.lit("")).otherwise(F.concat(s["text"], pair(s), F.lit(PAIR_SEPARATOR)))
        return (F.when(s["value"] == e["value"], state(s["text"], e["value"], s["cnt"] + e["cnt"]))
                .otherwise(state(before, e["value"], e["cnt"])))

    def part(attr: str) -> Column:
        own = F.sort_array(F.transform(F.filter(rows, lambda e: e[attr].isNotNull()), lambda e: F.struct(
            e[attr].cast("string").alias("value"), e["cnt"].cast("long").alias("cnt"))))
        none = state(F.lit(""), F.lit(None).cast("string"), F.lit(0).cast("long"))
        return F.when(F.size(own) > 0, F.concat(F.lit(attr + ATTR_SEPARATOR), F.aggregate(
            own, none, add, lambda s: F.concat(s["text"], pair(s)))))

    return F.concat_ws(PART_SEPARATOR, *[part(attr) for attr in sorted(attrs)])
