"""The prefix trie of conversations: which openings they share, and what storing those once would save.

Equal conversations are counted first, and the distinct ones sorted by their
turns. Those next to each other are linked at the number of opening turns that
they share. Union-find takes these links from the deepest up: each merge makes a
branching node, and the turns above a merged group, up to the next merge, are
nodes with a single child. Blocks of sorted conversations are merged apart from
each other. The nodes along a block's first and last conversation may go on in the
next block; only these are joined across the borders, on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from os.path import commonprefix

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from eventide.llm.storage import stored

TURN_BYTES = 16
NODE = {"first": "long", "depth": "int", "parent": "long", "parent_side": "int", "n": "long", "children": "long",
        "leaves": "long", "saved": "long", "ends": "binary", "block": "long", "side": "int", "both": "boolean",
        "turn": "binary", "size": "long"}


@dataclass
class Group:
    """Neighbouring conversations with the same first ``depth`` turns, and what lies below that node.

    ``sides`` holds 0 and 1 if the block's first and last conversation are among
    them; ``waiting`` the finished nodes that still lack this node's first member.
    """

    at: int
    depth: int
    n: int
    first: int
    ends: bytes | None
    sides: set[int]
    children: int = 0
    leaves: int = 0
    saved: int = 0
    waiting: list[dict] = field(default_factory=list)


def block_nodes(paths: list[bytes], sizes: list, counts: list[int], firsts: list[int], block: int) -> list[dict]:
    """The trie's nodes within one block of sorted, distinct conversations.

    Nodes that hold the first or last conversation are open: their sums leave out
    the open nodes below, which the next blocks may add to.
    """
    last, done = len(paths) - 1, []
    groups = [Group(i, len(p) // TURN_BYTES, counts[i], firsts[i], sha256(p).digest(), {s for s, end in ((0, 0), (1, last)) if i == end})
              for i, p in enumerate(paths)]
    up = list(range(len(paths)))

    def find(i: int) -> int:
        while up[i] != i:
            up[i] = up[up[i]]
            i = up[i]
        return i

    def close(g: Group) -> None:
        """Finish the group's node and move up to the turn before it."""
        size = int(sizes[g.at][g.depth - 1]) if g.depth else 0
        node = {"first": g.first, "depth": g.depth, "parent": None, "parent_side": None, "n": g.n, "children": g.children,
                "leaves": g.leaves, "saved": g.saved, "ends": g.ends, "block": block, "side": None, "both": len(g.sides) == 2,
                "turn": None, "size": size}
        for below in g.waiting:
            below["parent"], below["parent_side"] = (None, min(g.sides)) if g.sides else (g.first, None)
        if g.sides:
            node |= {"side": min(g.sides), "turn": paths[g.at][(g.depth - 1) * TURN_BYTES:g.depth * TURN_BYTES] if g.depth else b""}
            g.children = g.leaves = g.saved = 0
            g.waiting = []
        else:
            node["leaves"] = g.leaves = g.leaves or 1
            node["saved"] = g.saved = g.saved + (g.n - 1) * size
            g.children, g.waiting = 1, [node]
        g.ends, g.depth = None, g.depth - 1
        done.append(node)

    shared = [len(commonprefix([a, b])) // TURN_BYTES for a, b in zip(paths, paths[1:])]
    for i in sorted(range(last), key=lambda i: -shared[i]):
        a, b = groups[find(i)], groups[find(i + 1)]
        for g in (a, b):
            while g.depth > shared[i]:
                close(g)
        if len(a.waiting) < len(b.waiting):
            a.waiting, b.waiting = b.waiting, a.waiting
        a.waiting += b.waiting
        a.n, a.first, a.ends, a.sides = a.n + b.n, min(a.first, b.first), a.ends or b.ends, a.sides | b.sides
        a.children, a.leaves, a.saved = a.children + b.children, a.leaves + b.leaves, a.saved + b.saved
        up[b.at] = a.at
        groups[b.at] = None
    top = groups[find(0)]
    while top.depth >= 0:
        close(top)
    return done


def join_borders(nodes: Iterable) -> list[dict]:
    """Merge the open nodes of all blocks where neighbouring blocks share turns, and finish their sums."""
    blocks: dict[int, tuple[list, list]] = {}
    for row in sorted(nodes, key=lambda r: (r["block"], r["depth"])):
        blocks.setdefault(row["block"], ([], []))[row["side"]].append(row)
    found, path = [], []

    def add(row, over: int | None) -> int:
        found.append({k: row[k] for k in ("depth", "turn", "size")} | {"over": over, "first": row["first"], "n": 0, "children": 0,
                                                                      "leaves": 0, "saved": 0, "ends": None, "at": []})
        if over is not None:
            found[over]["children"] += 1
        return len(found) - 1

    for block in sorted(blocks):
        left, right = blocks[block]
        known, path, through = path, [], 0
        for row in left:
            depth = row["depth"]
            same = len(path) == depth and depth < len(known) and found[known[depth]]["turn"] == row["turn"] and (
                depth == 0 or path[-1] == known[depth - 1])
            path.append(known[depth] if same else add(row, path[-1] if path else None))
            through += row["both"]
        ends = path[:through]
        for row in right:
            ends.append(add(row, ends[-1]))
        for row, at in [*zip(left, path), *zip(right, ends[through:])]:
            node = found[at]
            node["first"], node["n"], node["ends"] = min(node["first"], row["first"]), node["n"] + row["n"], node["ends"] or row["ends"]
            for name in ("children", "leaves", "saved"):
                node[name] += row[name]
            node["at"].append((block, row["side"]))
        path = ends
    for node in reversed(found):
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["n"] - 1) * node["size"]
        if node["over"] is not None:
            over = found[node["over"]]
            over["leaves"] += node["leaves"]
            over["saved"] += node["saved"]
    for node in found:
        node["parent"] = None if node["over"] is None else found[node["over"]]["first"]
    return found


def turn_sequences(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per conv_id, ``path`` (16 bytes of digest for each turn, in order) and ``sizes`` (code points of their texts).

    A task holds the digests of one conversation at a time, not its texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES))
    told = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.char_length(text).cast("long").alias("size")).alias("t"))
    if ids is not None:
        told = told.unionByName(ids.select("conv_id", F.lit(None).cast(told.schema["t"].dataType).alias("t")))
    return (told.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform("t.digest", F.hex), "")).alias("path"),
                    F.col("t.size").alias("sizes")))


def _end_hashes(sequences: DataFrame) -> DataFrame:
    """Per distinct conversation, the SHA-256 of the ids that have it, ascending and comma-joined.

    Ids are first joined to short texts over ranges, so that many copies of one
    conversation reach the task that hashes them as few rows.
    """
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["conv_id"].astype(str).groupby(batch["ends"], sort=False)
            yield pd.DataFrame({"start": batch["conv_id"].groupby(batch["ends"], sort=False).first(), "ids": ids.agg(",".join)}).reset_index()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for batch in batches:
            rows = []
            for ends, ids in zip(batch["ends"], batch["ids"]):
                if ends == now:
                    digest.update(b"," + ids.encode())
                    continue
                if now is not None:
                    rows.append((now, digest.hexdigest()))
                now, digest = ends, sha256(ids.encode())
            yield pd.DataFrame(rows, columns=["ends", "ends_sha256"], dtype=object)
        if now is not None:
            yield pd.DataFrame([(now, digest.hexdigest())], columns=["ends", "ends_sha256"], dtype=object)

    ids = sequences.select(F.sha2("path", 256).alias("ends"), "conv_id").repartitionByRange("ends", "conv_id").sortWithinPartitions("ends", "conv_id")
    return (ids.mapInPandas(joined, "ends string, start long, ids string").repartition("ends").sortWithinPartitions("ends", "start")
            .mapInPandas(hashed, "ends string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, block: int = 50_000) -> DataFrame:
    """One row per node of the trie of conversations: per distinct sequence of opening turns.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``, nulls
    first, and equal ones by a digest of their content; null roles and texts are
    empty. ``ids`` (conv_id) may name conversations that have no turns. Rows without
    a conv_id are left out. The root has depth 0.

    Returns conv_id (the smallest that starts so), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (over the node and all below it,
    the characters of the last text times the conversations that repeat it) and
    ends_sha256 (of the ids of the conversations that end there).
    A task sorts out ``block`` distinct conversations at a time.
    """
    sequences = stored(turn_sequences(turns, ids), "turn-sequences")
    distinct = (sequences.groupBy("path").agg(F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("first"))
                .repartitionByRange("path").sortWithinPartitions("path"))

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= block:
                yield nodes(pd.concat(held), number)
                number, held = number + 1, []
        if held:
            yield nodes(pd.concat(held), number)

    def nodes(rows: pd.DataFrame, number: int) -> pd.DataFrame:
        found = block_nodes([bytes(p) for p in rows["path"]], rows["sizes"].tolist(), rows["n"].tolist(), rows["first"].tolist(), number)
        return pd.DataFrame(found, columns=list(NODE), dtype=object)

    schema = ", ".join(f"{name} {kind}" for name, kind in NODE.items())
    found = stored(distinct.mapInPandas(merged, schema), "conversation-nodes")
    borders = join_borders(found.where("side is not null").collect())
    spark = found.sparkSession
    columns = ["first", "depth", "parent", "n", "children", "leaves", "saved", "ends"]
    finished = spark.createDataFrame([tuple(b[c] for c in columns) for b in borders], ", ".join(f"{c} {NODE[c]}" for c in columns))
    places = spark.createDataFrame([(block, side, b["depth"] + 1, b["first"]) for b in borders for block, side in b["at"]],
                                   "block long, parent_side int, depth int, border long")
    inner = (found.where("side is null").join(places, ["block", "parent_side", "depth"], "left")
             .withColumn("parent", F.coalesce("parent", "border")).select(*columns))
    every = inner.unionByName(finished).withColumn("ends", F.lower(F.hex("ends")))
    nothing = F.lit(sha256(b"").hexdigest()).alias("ends_sha256")
    whole = every.where("ends is null").select("*", nothing).unionByName(every.join(_end_hashes(sequences), "ends").select(*every.columns, "ends_sha256"))
    return whole.select(F.col("first").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
                        F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
                        F.col("saved").alias("saved_tokens"), "ends_sha256")
