"""Near-duplicate vectors, found with robust-pruned neighbour graphs.

Vectors go to the shards of their nearest centres, so shards overlap. In each
shard every vector is joined to a few neighbours, pruned so that the edges lead
in different directions; a vector's edges from all its shards are united. More
edges join groups that have a pair within range but no edge between them. A
greedy search over the graph, started from the shard's medoid and from the
vector's own place, finds which vectors belong together. All pairs of such a
group are verified in double precision, and the recall is measured against
brute force for a sample; if it is too low, the shards are made to overlap more.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.components import connected_components, spanning_links
from eventide.llm.storage import stored
from eventide.sources.tables import read_table

DEGREE = 16
BEAM = 16


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, digest, unit) of the vectors that have a direction.

    Null and zero vectors, and those with null or non-finite components, have
    none. Equal directions have equal digests.
    """
    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, vector in zip(batch["vec_id"], batch["embedding"]):
                v = np.asarray(vector, dtype=np.float64)
                largest = np.abs(v).max() if len(v) else 0.0
                if np.isfinite(largest) and largest > 0:
                    v = v / largest
                    v = v / np.sqrt(v @ v) + 0.0
                    rows.append((i, md5(v.tobytes()).hexdigest(), v))
            yield pd.DataFrame(rows, columns=["vec_id", "digest", "unit"])

    whole = vectors.where("embedding is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return whole.mapInPandas(scale, "vec_id long, digest string, unit array<double>")


def choose_centres(points: DataFrame, shard_rows: int, max_centres: int) -> dict[int, np.ndarray]:
    """For each vector length, about one point per ``shard_rows`` as a centre, ``max_centres`` at most."""
    sizes = {r["d"]: r["n"] for r in points.groupBy(F.size("unit").alias("d")).agg(F.count("*").alias("n")).collect()}
    centres = {}
    for d, n in sizes.items():
        count = min(max_centres, max(1, n // shard_rows))
        chosen = points.where(F.size("unit") == d).orderBy(F.xxhash64("digest"), "digest").limit(count).select("unit").collect()
        centres[d] = np.array([r["unit"] for r in chosen])
    return centres


def _neighbours(units: np.ndarray, rows: int = 1024) -> np.ndarray:
    """Robust pruning: each row's nearest others, leaving out those that a chosen one is closer to."""
    n = len(units)
    near = min(n - 1, 3 * DEGREE)
    chosen = np.full((n, DEGREE), -1)
    for i in range(0, n, rows):
        own = units[i:i + rows]
        close = own @ units.T
        close[np.arange(len(own)), np.arange(i, i + len(own))] = -2
        around = np.argpartition(-close, near - 1, axis=1)[:, :near]
        around = np.take_along_axis(around, np.argsort(-np.take_along_axis(close, around, 1), axis=1), 1)
        far = 1 - np.take_along_axis(close, around, 1)
        free = np.ones(around.shape, dtype=bool)
        for k in range(DEGREE):
            first = free.argmax(axis=1)
            some = free[np.arange(len(own)), first]
            picked = around[np.arange(len(own)), first]
            chosen[i:i + len(own), k] = np.where(some, picked, -1)
            between = 1 - np.einsum("qnd,qd->qn", units[around], units[picked])
            free &= 1.2 * between > far
            free[np.arange(len(own)), first] = False
    return chosen


def _joining_edges(units: np.ndarray, edges: np.ndarray, least: float, rows: int = 1024) -> np.ndarray:
    """More columns of edges, until no pair within range lies in groups that edges within range leave apart."""
    a, k = np.nonzero(edges >= 0)
    b = edges[a, k]
    near = np.concatenate([np.einsum("nd,nd->n", units[a[i:i + rows * DEGREE]], units[b[i:i + rows * DEGREE]]) >= least
                           for i in range(0, len(a), rows * DEGREE)])
    a, b, more = a[near], b[near], []
    while True:
        label = np.arange(len(units))
        node, root = spanning_links(a, b)
        label[node] = root
        closest = np.full(len(units), -1)
        for i in range(0, len(units), rows):
            close = units[i:i + rows] @ units.T
            close[label[i:i + rows, None] == label] = -2
            best = close.argmax(axis=1)
            closest[i:i + rows] = np.where(close[np.arange(len(best)), best] >= least, best, -1)
        apart = np.flatnonzero(closest >= 0)
        if not len(apart):
            return np.stack(more, axis=1) if more else np.zeros((len(units), 0), dtype=np.int64)
        more.append(closest)
        a, b = np.concatenate([a, apart]), np.concatenate([b, closest[apart]])


def greedy_search(units: np.ndarray, edges: np.ndarray, queries: np.ndarray, start: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, found) within range, by best-first search for all ``queries`` side by side.

    ``edges`` pads with -1. The search of a query goes on while its best
    unvisited candidate is among the closest ``BEAM``. All its own edges are
    followed, so groups that edges within range connect are found whole.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    wanted = units[queries]
    beam = np.full((n, BEAM), -1)
    beam[:, 0], beam[:, 1] = queries, np.where(queries == start, -1, start)
    score = np.where(beam >= 0, np.einsum("qbd,qd->qb", units[beam], wanted), -2.0)
    open_ = beam >= 0
    met = (beam[:, 1] >= 0) & (score[:, 1] >= least)
    found_q, found = [queries[met]], [beam[met, 1]]
    while (live := np.flatnonzero(open_.any(axis=1))).size:
        best = np.where(open_[live], score[live], -3).argmax(axis=1)
        open_[live, best] = False
        step = edges[beam[live, best]]
        known = (step[:, :, None] == beam[live][:, None, :]).any(axis=2) | (step < 0)
        reach = np.where(known, -2.0, np.einsum("qbd,qd->qb", units[step], wanted[live]))
        q, k = np.nonzero(reach >= least)
        found_q.append(queries[live[q]])
        found.append(step[q, k])
        every = np.concatenate([score[live], reach], axis=1)
        keep = np.argpartition(-every, BEAM - 1, axis=1)[:, :BEAM]
        at = rows[:len(live)]
        beam[live] = np.concatenate([beam[live], step], axis=1)[at, keep]
        score[live] = every[at, keep]
        open_[live] = np.concatenate([open_[live], ~known], axis=1)[at, keep]
    return np.concatenate(found_q), np.concatenate(found)


def _shard_links(shard: pd.DataFrame, least: float) -> pd.DataFrame:
    """Verified links of one shard: per vector how many others it links, and links that connect them.

    A pair that shares several shards is counted in the first of them only.
    """
    shard = shard.sort_values("point", ignore_index=True)
    points, units = shard["point"].to_numpy(), np.stack(shard["unit"])
    if len(points) < 2:
        return pd.DataFrame({"point": points[:0], "other": points[:0], "linked": points[:0]})
    width = max(map(len, shard["edges"]))
    edges = np.full((len(points), max(width, 1)), -1)
    for i, others in enumerate(shard["edges"]):
        at = np.searchsorted(points, others).clip(max=len(points) - 1)
        at = at[points[at] == others]
        edges[i, :len(at)] = at
    light = units.astype(np.float32)
    medoid = int((light @ light.mean(axis=0)).argmax())
    pairs = [greedy_search(light, edges, np.arange(i, min(i + 2048, len(points))), medoid, least - 1e-4)
             for i in range(0, len(points), 2048)]
    a, b = (np.concatenate(side) for side in zip(*pairs))
    node, root = spanning_links(a[a != b], b[a != b])
    label = np.arange(len(points))
    label[node] = root
    homes, copies = np.stack(shard["shards"]), shard["copies"].to_numpy()
    here, linked, links = shard["shard"].iloc[0], np.zeros(len(points), dtype=np.int64), [(points[:0], points[:0])]
    members = np.flatnonzero(np.bincount(label, minlength=len(points))[label] > 1)
    members = members[np.argsort(label[members], kind="stable")]
    for group in np.split(members, np.flatnonzero(np.diff(label[members])) + 1) if len(members) else []:
        for i in range(0, len(group), 1024):
            part = group[i:i + 1024]
            near = units[part] @ units[group].T >= least
            near[np.arange(len(part)), np.arange(i, i + len(part))] = False
            q, k = np.nonzero(near)
            links.append(spanning_links(points[part[q]], points[group[k]]))
            earlier = np.zeros(near.shape, dtype=bool)
            for own in homes[part].T:
                earlier |= (own < here)[:, None] & (own[:, None, None] == homes[group][None]).any(axis=2)
            linked[part] += (near & ~earlier) @ copies[group]
    a, b = (np.concatenate(side) for side in zip(*links))
    some = np.flatnonzero(linked)
    return pd.DataFrame({"point": np.concatenate([points[some], a]), "other": np.concatenate([points[some], b]),
                         "linked": np.concatenate([linked[some], np.zeros(len(a), dtype=np.int64)])})


def find_links(points: DataFrame, centres: dict[int, np.ndarray], overlap: int, least: float) -> DataFrame:
    """Rows (point, other, linked): counts of linked vectors, and links that connect each component."""
    shared = points.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("array<long>")
    def nearest(units: pd.Series) -> pd.Series:
        out = []
        for v in units:
            known = shared.value[len(v)]
            first = np.argsort(-(known @ v), kind="stable")[:overlap]
            out.append(np.pad(first, (0, overlap - len(first)), mode="edge") + (len(v) << 32))
        return pd.Series(out)

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        names = shard["point"].to_numpy()
        if len(names) < 2:
            return pd.DataFrame({"point": names, "edges": [names[:0]] * len(names)})
        units = np.stack(shard["unit"]).astype(np.float32)
        chosen = _neighbours(units)
        chosen = np.concatenate([chosen, _joining_edges(units, chosen, least - 1e-4)], axis=1)
        return pd.DataFrame({"point": names, "edges": [names[c[c >= 0]] for c in chosen]})

    placed = stored(points.withColumn("shards", nearest("unit"))
                    .select("*", F.explode(F.array_distinct("shards")).alias("shard")), "vector-shards")
    graph = (placed.select("shard", "point", "unit").groupBy("shard").applyInPandas(build, "point long, edges array<long>")
             .groupBy("point").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")))
    return stored(placed.join(graph, "point").groupBy("shard")
                  .applyInPandas(lambda shard: _shard_links(shard, least), "point long, other long, linked long"), "vector-links")


def measured_recall(points: DataFrame, counts: DataFrame, least: float, sample: int = 1000, few: int = 10) -> float:
    """The mean share of a vector's true links that ``counts`` holds, for ``sample`` random points against all.

    Vectors with at most ``few`` links and those with more are averaged apart,
    and the lower mean counts, so large groups do not hide what small ones miss.
    """
    chosen = (points.orderBy(F.xxhash64("digest"), "digest").limit(sample).select("point", "unit")
              .join(counts, "point", "left").fillna({"linked": 0}).collect())
    by_size: dict[int, list] = {}
    for r in chosen:
        by_size.setdefault(len(r["unit"]), []).append(r)
    queries = {d: (np.array([r["point"] for r in rs]), np.array([r["unit"] for r in rs])) for d, rs in by_size.items()}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for d, rows in batch.groupby(batch["unit"].map(len)):
                names, units = queries.get(d, (np.zeros(0, dtype=np.int64), np.zeros((0, d))))
                near = (units @ np.stack(rows["unit"]).T >= least) & (names[:, None] != rows["point"].to_numpy())
                yield pd.DataFrame({"point": names, "true": near @ rows["copies"].to_numpy()})

    true = (points.select("point", "unit", "copies").mapInPandas(compare, "point long, true long")
            .groupBy("point").agg(F.sum("true").alias("true")).where(F.col("true") > 0).collect())
    linked = {r["point"]: r["linked"] for r in chosen}
    shares: tuple[list[float], list[float]] = [], []
    for r in true:
        shares[r["true"] > few].append(linked[r["point"]] / r["true"])
    return min((sum(x) / len(x) for x in shares if x), default=1.0)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, shard_rows: int = 1500, max_centres: int = 16_384,
                           min_recall: float = 0.95) -> DataFrame:
    """Link the vectors of ``vectors`` (vec_id, embedding) whose cosine is at least ``least``.

    Returns per row vec_id, the number of other vectors it links to, the least
    vec_id of its component, and whether that is itself. Vectors without a
    direction, and vectors of different lengths, never link. Equal directions
    are compared once.
    """
    units = stored(unit_vectors(vectors), "unit-vectors")
    points = stored(units.groupBy("digest").agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"), F.first("unit").alias("unit")), "vector-points")
    centres, overlap = choose_centres(points, shard_rows, max_centres), 2
    most = max([1, *map(len, centres.values())])
    while True:
        found = find_links(points, centres, overlap, least)
        counts = found.where("linked > 0").groupBy("point").agg(F.sum("linked").alias("linked"))
        # With every vector in every shard, no pair is left out.
        if overlap >= most or measured_recall(points, counts, least) >= min_recall:
            break
        overlap *= 2
    components = connected_components(found.where("point <> other").select(F.col("point").alias("a"), F.col("other").alias("b")))
    of_digest = (points.select("digest", "point", "copies").join(counts, "point", "left")
                 .join(components.withColumnRenamed("node", "point"), "point", "left")
                 .select("digest", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "point").alias("component_id")))
    linked = units.select("vec_id", "digest").join(of_digest, "digest").drop("digest")
    alone = (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(units.select("vec_id").distinct(), "vec_id", "left_anti")
             .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every stored vector."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
