"""Near-duplicate vectors, found with hierarchical navigable small-world graphs.

Equal vectors of a label are collapsed to one first.  The others are dealt to shards of bounded
size; each task indexes one shard in a graph and asks it for the neighbours of every vector of
another shard, so that all pairs of shards of a label are covered.  Before a graph is used, a sample
of its own vectors is compared with a full scan, and the search beam is widened until the sample's
recall is high enough; a shard whose graph can't reach it is compared in full.  Every hit is checked by
its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rillet.llm.components import connected_components
from rillet.llm.wordcodes import mix
from rillet.session import scratch_path

SHARD_ROWS = 1 << 14
#: Links per vector in the upper layers and in the lowest one, and the beam of an insertion.
LINKS, LOW_LINKS, BUILD_BEAM = 12, 24, 32
#: Vectors whose neighbours are counted, and how many of those that have some are audited.
TRIED, AUDITED, RECALL = 1024, 64, 0.98

_FOUND = "vec_id long, links long, linked_id long"


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of one label with a cosine of at least ``threshold``.

    Reads ``vec_id``, ``embedding`` (array of numbers) and ``label`` and ignores other columns.
    Returns a row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable by links, itself included) and ``kept``
    (``vec_id = component_id``).  Rows with a null label or vec_id, and vectors that are null, empty,
    zero or hold a null or non-finite number, link with nothing; vectors of different lengths don't
    link.  Links are never false; a few may be missed, see ``RECALL``."""
    given = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string").alias("label"),
                           F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = (given.where(usable).groupBy("label", "vector")
                .agg(F.min("vec_id").alias("first_id"), F.count("vec_id").alias("copies")))
    shards = (distinct.groupBy("label", F.size("vector").alias("width")).count()
              .select("label", "width", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("shards")))
    own = F.pmod(F.xxhash64("first_id"), F.col("shards")).cast("int")
    # A shard pair (one, two) indexes shard one and asks for shard two; side 0 comes first.
    dealt = (distinct.withColumn("width", F.size("vector")).join(shards, ["label", "width"])
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
             .select(F.concat_ws(":", "width", "label").alias("label"), F.least("own", "other").alias("one"),
                     F.greatest("own", "other").alias("two"), (F.col("own") > F.col("other")).cast("int").alias("side"),
                     F.col("first_id").alias("vec_id"), "copies", "vector"))
    found = _found(dealt, threshold)
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first_id")
    groups = connected_components(found.select("vec_id", "linked_id")).withColumnRenamed("item", "first_id")
    table = (distinct.join(links, "first_id", "left").join(groups, "first_id", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return (given.withColumn("vector", F.when(usable, F.col("vector"))).join(table, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _found(dealt: DataFrame, threshold: float) -> DataFrame:
    """Written to the shared folder: two results are made from it."""
    path = scratch_path(dealt.sparkSession, "vector-links")
    (dealt.repartition("label", "one", "two").sortWithinPartitions("label", "one", "two", "side", "vec_id")
     .mapInArrow(lambda batches: _tasks(batches, threshold), _FOUND).write.parquet(path))
    return dealt.sparkSession.read.parquet(path)


def _tasks(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Gather the two shards of a pair (bounded by ``SHARD_ROWS``) and link them."""
    place, rows = None, []
    for batch in batches:
        width = np.diff(batch.column(6).offsets.to_numpy())
        flat = batch.column(6).flatten().to_numpy()
        begins = np.cumsum(width) - width
        for k, (label, one, two, side, vec, copies) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:6]))):
            if place != (label, one, two):
                if rows:
                    yield _link_shards(rows, threshold)
                place, rows = (label, one, two), []
            rows.append((side, vec, copies, flat[begins[k]:begins[k] + width[k]]))
    if rows:
        yield _link_shards(rows, threshold)


def _link_shards(rows: list[tuple], threshold: float) -> pa.RecordBatch:
    side, ids, copies = (np.array([r[k] for r in rows], np.int64) for k in range(3))
    unit = np.stack([r[3] for r in rows])
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
    links, group = link_units(unit, int(np.count_nonzero(side == 0)), copies, threshold)
    hit = np.flatnonzero(links)
    return pa.record_batch([pa.array(ids[hit]), pa.array(links[hit]), pa.array(ids[group[hit]])],
                           ["vec_id", "links", "linked_id"])


def link_units(unit: np.ndarray, indexed: int, copies: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Link unit vectors: the first ``indexed`` ones are put in a graph, and the others are looked
    up in it, or, if there are none, the indexed ones themselves.  Returns for each vector how many
    it links with, counting ``copies``, and the first vector that it reaches by links."""
    links, group = np.zeros(len(unit), np.int64), np.arange(len(unit))
    if not indexed:
        return links, group
    graph = Graph(unit[:indexed])
    beam = graph.audited_beam(threshold)
    alone = indexed == len(unit)
    for k in range(0 if alone else indexed, len(unit)):
        hits = graph.within(unit[k], threshold, beam)
        hits = hits[hits != k]
        if not len(hits):
            continue
        links[k] += copies[hits].sum()
        if not alone:
            links[hits] += copies[k]
        mine = np.unique(np.append(group[hits], group[k]))
        if len(mine) > 1:
            group[np.isin(group, mine)] = mine[0]
    return links, group


class Graph:
    """A navigable small-world graph over unit vectors, with fewer vectors in each higher layer."""

    def __init__(self, unit: np.ndarray) -> None:
        self.unit, self.quick = unit, unit.astype(np.float32)
        chance = (mix(np.arange(1, len(unit) + 1, dtype=np.uint64)) >> np.uint64(11)) / 2.0 ** 53
        self.height = np.minimum(8, (-np.log(chance + 1e-18) / np.log(LINKS)).astype(int))
        self.layers = [np.full((len(unit), LOW_LINKS if k == 0 else LINKS), -1, np.int32)
                       for k in range(self.height.max() + 1)]
        self.seen, self.turn = np.zeros(len(unit), np.int64), 0
        self.entry = 0
        for k in range(1, len(unit)):
            self._insert(k)

    def _insert(self, k: int) -> None:
        at, top = np.array([self.entry]), int(self.height[self.entry])
        for layer in range(top, -1, -1):
            joins = layer <= self.height[k]
            at, near = self._search(self.quick[k], at, BUILD_BEAM if joins else 1, layer)
            if joins:
                chosen = self._spread(at, near, LINKS)
                links = self.layers[layer]
                links[k, :len(chosen)] = chosen
                for c in chosen.tolist():
                    free = np.flatnonzero(links[c] < 0)
                    if len(free):
                        links[c, free[0]] = k
                    else:
                        others = np.append(links[c], k)
                        near_c = self.quick[others] @ self.quick[c]
                        order = np.argsort(-near_c)
                        kept = self._spread(others[order], near_c[order], links.shape[1] * 3 // 4)
                        links[c] = -1
                        links[c, :len(kept)] = kept
        if self.height[k] > top:
            self.entry = k

    def _spread(self, at: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Choose neighbours in different directions: those nearer to the vector than to a neighbour
        chosen before; then the nearest of the rest."""
        between = self.quick[at] @ self.quick[at].T
        blocked, chosen = np.zeros(len(at), bool), []
        for k in range(len(at)):
            if not blocked[k]:
                chosen.append(k)
                if len(chosen) == most:
                    break
                blocked |= between[k] > near
        rest = np.setdiff1d(np.arange(len(at)), chosen)[:most - len(chosen)]
        return at[np.concatenate([chosen, rest]).astype(int)]

    def _search(self, vector: np.ndarray, at: np.ndarray, beam: int, layer: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found, nearest first, by following links from ``at``."""
        self.turn += 1
        self.seen[at] = self.turn
        near = self.quick[at] @ vector
        fresh = np.ones(len(at), bool)
        while fresh.any():
            new = self.layers[layer][at[fresh]].ravel()
            new = new[new >= 0]
            new = np.unique(new[self.seen[new] != self.turn])
            self.seen[new] = self.turn
            at, near = np.concatenate([at, new]), np.concatenate([near, self.quick[new] @ vector])
            fresh = np.arange(len(at)) >= len(at) - len(new)
            order = np.argsort(-near)[:beam]
            at, near, fresh = at[order], near[order], fresh[order]
        return at, near

    def within(self, vector: np.ndarray, threshold: float, beam: int) -> np.ndarray:
        """All vectors found with a cosine of at least ``threshold``.  The beam is doubled until it
        also holds a vector below the threshold, so a large group is not cut off.  Without a beam, all
        vectors are compared."""
        if not beam:
            return np.flatnonzero(self.unit @ vector >= threshold)
        quick, at = vector.astype(np.float32), np.array([self.entry])
        for layer in range(int(self.height[self.entry]), 0, -1):
            at, _ = self._search(quick, at, 1, layer)
        while True:
            at, near = self._search(quick, at, beam, 0)
            if len(at) < beam or near[-1] < threshold - 1e-5:
                break
            beam *= 2
        at = at[near >= threshold - 1e-5]
        return at[self.unit[at] @ vector >= threshold]

    def audited_beam(self, threshold: float) -> int:
        """The smallest beam, by doubling, with which vectors that have neighbours find ``RECALL`` of them,
        not counting themselves; 0 if none is wide enough."""
        sample = np.unique(np.linspace(0, len(self.unit) - 1, TRIED).astype(int))
        others = np.concatenate([(self.unit[part] @ self.unit.T >= threshold).sum(axis=1) - 1
                                 for part in np.array_split(sample, 16)])
        sample, others = sample[others > 0][:AUDITED], others[others > 0][:AUDITED]
        beam = BUILD_BEAM
        while sum(len(self.within(self.unit[k], threshold, beam)) - 1 for k in sample) < RECALL * others.sum():
            if beam >= len(self.unit):
                return 0
            beam *= 2
        return beam
