"""SimHash near-duplicates, found by covering the fingerprints with anchor points.

The anchors are the codewords of the perfect binary Golay code on two blocks of
23 fingerprint bits: every 23-bit word lies within 3 bits of exactly one
codeword. Two fingerprints that differ in at most ``t`` bits have a point
between them at most ``ceil(t / 2)`` bits from both. So each fingerprint is
copied to every anchor that is the nearest one of some point that close to it
(all of them lie within the covering radius plus the threshold), and any two
fingerprints within ``t`` bits meet at an anchor. There, all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.llm.components import connected_components, spanning_links
from eventide.llm.storage import stored
from eventide.sources.tables import read_table

BLOCK = 23
GOLAY = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
SLICE = 1 << 16


def fingerprint(text: str | None, width: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A to Z are lower-cased. Each shingle counts as often as it occurs. A text
    of fewer than ``width`` words is one shingle. A bit is set if it is set in
    over half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= width:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-width]]).tolist()
    stops = (ends[width - 1:] - 1).tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), SLICE):
        part = zip(starts[i:i + SLICE], stops[i:i + SLICE])
        hashes = np.array([digest(joined[a:b], 42) for a, b in part], dtype="<u8")
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        total += (np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * total > len(starts), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, width: int = 3) -> Column:
    """The SimHash of a text column, as a signed long."""
    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.fromiter((fingerprint(t, width) for t in batch), dtype=np.uint64, count=len(batch))
            yield pd.Series(found.view(np.int64))

    return simhash(text.cast("string"))


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each single bit, and the error pattern of each syndrome."""
    single = []
    for i in range(BLOCK):
        rest = 1 << i
        for k in range(BLOCK - 1, 10, -1):
            if rest >> k & 1:
                rest ^= GOLAY << (k - 11)
        single.append(rest)
    errors = np.zeros(1 << 11, dtype=np.int64)
    for size in (1, 2, 3):
        for bits in combinations(range(BLOCK), size):
            errors[np.bitwise_xor.reduce([single[i] for i in bits])] = sum(1 << i for i in bits)
    return np.array(single), errors


def anchors_of(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors: every anchor that each fingerprint is copied to."""
    single, errors = _golay()
    mask = (1 << BLOCK) - 1
    blocks = [prints & mask, prints >> BLOCK & mask]
    syndromes = []
    for word in blocks:
        found = np.zeros(len(word), dtype=np.int64)
        for i in range(BLOCK):
            found ^= (word >> i & 1) * single[i]
        syndromes.append(found)
    every = []
    for size in range((max_distance + 1) // 2 + 1):
        for bits in combinations(range(2 * BLOCK), size):
            nearest = []
            for b in range(2):
                own = [i - b * BLOCK for i in bits if i // BLOCK == b]
                flip = sum(1 << i for i in own)
                change = int(np.bitwise_xor.reduce(single[own])) if own else 0
                nearest.append(blocks[b] ^ flip ^ errors[syndromes[b] ^ change])
            every.append(nearest[0] << BLOCK | nearest[1])
    table = np.sort(np.stack(every, axis=1), axis=1)
    new = np.ones(table.shape, dtype=bool)
    new[:, 1:] = table[:, 1:] != table[:, :-1]
    return np.nonzero(new)[0], table[new]


def _links_at(prints: np.ndarray, max_distance: int, rows: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints at one anchor, thinned block by block."""
    left, right = [], []
    for i in range(0, len(prints), rows):
        near = np.bitwise_count(prints[i:i + rows, None] ^ prints[None, i:]) <= max_distance
        a, b = np.nonzero(near)
        far = a < b
        left.append(prints[i + a[far]])
        right.append(prints[i + b[far]])
        if sum(map(len, left)) > 1 << 20:
            a, b = spanning_links(np.concatenate(left), np.concatenate(right))
            left, right = [a], [b]
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct fingerprints in ``fingerprint``. Of the pairs found
    at an anchor, only as many are returned as keep its fingerprints connected.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(values), SLICE):
                part = values[i:i + SLICE]
                row, anchor = anchors_of(part, max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row])], ["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A partition is sorted by anchor; an anchor's rows may go on in the next batch.
        anchors = prints = np.zeros(0, dtype=np.int64)
        for batch in batches:
            anchors = np.concatenate([anchors, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False)])
            last = np.searchsorted(anchors, anchors[-1]) if len(anchors) else 0
            yield from linked(anchors[:last], prints[:last])
            anchors, prints = anchors[last:], prints[last:]
        yield from linked(anchors, prints)

    def linked(anchors: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else []
        stops = np.append(starts[1:], len(anchors)) if len(anchors) else []
        found = [_links_at(prints[a:b], max_distance) for a, b in zip(starts, stops) if b - a > 1]
        if found:
            a, b = spanning_links(*(np.concatenate(side) for side in zip(*found)))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    copies = prints.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long")
    return (copies.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a long, b long").distinct())


def group_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """The group of each distinct value of ``fingerprint``: the least fingerprint it reaches."""
    distinct = prints.select("fingerprint").distinct()
    groups = connected_components(fingerprint_links(distinct, max_distance))
    return groups.withColumnsRenamed({"node": "fingerprint", "component": "group"})


def near_duplicates(docs: DataFrame, keep: list[str], width: int = 3, max_distance: int = 2) -> DataFrame:
    """Group the documents of ``docs`` (column text) whose fingerprints are linked.

    Returns the kept columns as the struct ``row``, the signed ``fingerprint``,
    the ``group`` and a ``row_id`` that tells repeated rows apart. Texts
    without words have fingerprint 0 and are linked like any others.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    prints = stored(docs.select(row, fingerprint_column(F.col("text"), width).alias("fingerprint"),
                                F.monotonically_increasing_id().alias("row_id")), "fingerprints")
    groups = group_fingerprints(prints, max_distance)
    return (prints.join(groups, "fingerprint", "left")
            .select("row", "fingerprint", F.coalesce("group", "fingerprint").alias("group"), "row_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every stored document and the least doc_id of its group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), ["doc_id"])
    least = found.groupBy("group").agg(F.min("row.doc_id").alias("component_id"))
    return found.join(least, "group").select(
        "row.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
