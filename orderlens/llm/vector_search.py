"""Nearest neighbours by largest inner product, through an inverted multi-index.

Both halves of the vectors are quantised on their own, so a pair of centroids names a
cell, and few centroids make many cells.  For a query, a heap walks the pairs from the
largest summed inner product down until the cells seen hold the wanted share of the
index; their entries are then reranked by the exact inner product in double precision.
Distance would not do for the walk: long vectors have large products, but lie far away.

Centroids are fitted on a bounded sample; every vector is indexed.  The index is dealt
out in blocks of neighbouring cells, large cells in several blocks, and queries meet
only the blocks that they visit.  For the share, a cell counts with ``CELL_ENTRIES`` at
most, so that a large group of equal vectors does not end a walk; all of its entries
are compared all the same.

``SHARE`` suits vectors that point almost anywhere, where near neighbours lie in many
cells; clustered vectors reach the same recall with far less.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tasks import map_batches, ship_package
from orderlens.operators.lineage import cut_lineage

SAMPLE_ROWS = 20_000
CENTROIDS = 64
SHARE = 0.6
CELL_ENTRIES = 200
INDEX_BLOCK, QUERY_BLOCK = 4000, 4000


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def fit_centroids(sample: np.ndarray, centroids: int = CENTROIDS, rounds: int = 15, seed: int = 0) -> np.ndarray:
    """K-means on the distinct rows of ``sample``; fewer centroids if it has fewer rows."""
    points = np.unique(sample, axis=0)
    rng = np.random.default_rng(seed)
    centres = points[rng.permutation(len(points))[:centroids]]
    for _ in range(rounds):
        nearest = nearest_centroid(points, centres)
        for i in range(len(centres)):
            if (mine := nearest == i).any():
                centres[i] = points[mine].mean(axis=0)
    return centres


def nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a column of equally long lists."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


class MultiIndex:
    """Centroids of both halves, and where the entries of each cell are."""

    def __init__(self, sample: np.ndarray, centroids: int = CENTROIDS):
        self.half = sample.shape[1] // 2
        self.centres = [fit_centroids(sample[:, : self.half], centroids), fit_centroids(sample[:, self.half :], centroids)]
        self.cells = len(self.centres[0]) * len(self.centres[1])

    def cell(self, vectors: np.ndarray) -> np.ndarray:
        first = nearest_centroid(vectors[:, : self.half], self.centres[0])
        return first * len(self.centres[1]) + nearest_centroid(vectors[:, self.half :], self.centres[1])

    def deal(self, entries: dict[int, int], block_rows: int) -> None:
        """Give each cell its first block and number of blocks, by its number of entries."""
        self.entries = np.array([entries.get(i, 0) for i in range(self.cells)])
        parts = np.maximum(1, -(-self.entries // block_rows))
        self.first_block, block, held = np.zeros(self.cells, int), 0, 0
        for cell in range(self.cells):
            if held and held + self.entries[cell] > block_rows:
                block, held = block + 1, 0
            self.first_block[cell] = block
            block += parts[cell] - 1
            held = block_rows if parts[cell] > 1 else held + self.entries[cell]
        self.parts = parts

    def walk(self, query: np.ndarray, entries: float) -> list[int]:
        """Filled cells by falling inner product with ``query``, until they count as ``entries``."""
        near = []
        for centres, half in zip(self.centres, (query[: self.half], query[self.half :]), strict=True):
            distance = -(centres @ half)
            order = np.argsort(distance, kind="stable")
            near.append((distance[order].tolist(), order.tolist()))
        (first, names), (second, others) = near
        width, sizes = len(second), self.entries
        found: list[int] = []
        heap = [(first[0] + second[0], 0, 0)]
        while heap and entries > 0:
            _, i, j = heapq.heappop(heap)
            cell = names[i] * width + others[j]
            if sizes[cell]:
                found.append(cell)
                entries -= min(sizes[cell], CELL_ENTRIES)
            if j + 1 < width:
                heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
        return found


def _best(entries: pa.Table, queries: pa.Table, count: int, cells: int) -> pa.Table:
    """The ``count`` best entries of one block for each query, from the cells that it visits."""
    entries = entries.sort_by("id")
    vectors, wanted = _matrix(entries["vector"]), _matrix(queries["vector"])
    ids, own = entries["id"].to_numpy(), queries["id"].to_numpy()
    seen = np.zeros((len(own), cells), bool)
    visits = queries["cells"].combine_chunks()
    seen[np.repeat(np.arange(len(own)), np.diff(visits.offsets)), visits.flatten()] = True
    scores = wanted @ vectors.T
    scores[~seen[:, entries["cell"].to_numpy()] | (ids == own[:, None])] = -np.inf
    rows = []
    cut = np.partition(scores, -count, axis=1)[:, -count] if len(ids) > count else np.full(len(own), -np.inf)
    for i, query in enumerate(wanted):
        # Equal vectors get equal scores only when summed alike, so the best are summed again.
        close = np.flatnonzero((scores[i] >= cut[i] - 1e-9 * (1 + abs(cut[i]))) & (scores[i] > -np.inf))
        exact = (vectors[close] * query).sum(axis=1)
        best = np.argsort(-exact, kind="stable")[:count]
        rows.append((np.full(len(best), own[i]), ids[close[best]], exact[best]))
    query_id, found, score = (np.concatenate(x) for x in zip(*rows, strict=True))
    return pa.table({"query_id": query_id, "found": found, "score": score})


def nearest(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    count: int = 20,
    share: float = SHARE,
    centroids: int = CENTROIDS,
) -> DataFrame:
    """The nearest other vectors of every query row: ``query_id``, ``rank``, ``key`` and ``score``.

    ``key`` is a unique integer.  Equal scores go by the smaller key.  Vectors that are
    null or zero, or hold anything but finite numbers, take no part; all others must be
    equally long.  With fewer than ``count`` candidates, all are returned.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where(usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    result = f"query_id long, rank int, {key} long, score double"
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], result)
    index = MultiIndex(np.stack(sample.to_numpy()), centroids)

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cell(_matrix(batch["vector"])) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], names=[*batch.schema.names, "cell"])

    celled = cut_lineage(map_batches(rows, with_cells, "id long, vector array<double>, is_query boolean, cell int"))
    counts = celled.groupBy("cell").agg(F.count(F.lit(1)), F.sum(F.col("is_query").cast("long"))).collect()
    index.deal({r[0]: r[1] for r in counts}, INDEX_BLOCK)
    groups = -(-sum(r[2] for r in counts) // QUERY_BLOCK)
    wanted = max(share * np.minimum(index.entries, CELL_ENTRIES).sum(), 2 * count)

    def with_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            ids = batch["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            block = index.first_block[cells] + ids.astype(np.int64) % index.parts[cells]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block, pa.int32()), batch["cell"], batch["id"], batch["vector"]], names=["block", "cell", "id", "vector"]
            )

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, query in enumerate(_matrix(batch["vector"]) if len(batch) else []):
                blocks: dict[int, list[int]] = {}
                for cell in index.walk(query, wanted):
                    for part in range(index.parts[cell]):
                        blocks.setdefault(int(index.first_block[cell]) + part, []).append(cell)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(blocks, pa.int32()),
                        pa.array([batch["id"][i].as_py()] * len(blocks), pa.int64()),
                        pa.array([query] * len(blocks), pa.list_(pa.float64())),
                        pa.array(blocks.values(), pa.list_(pa.int32())),
                    ],
                    names=["block", "id", "vector", "cells"],
                )

    entries = map_batches(celled, with_blocks, "block int, cell int, id long, vector array<double>")
    entries = entries.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(0, groups - 1)))))
    queries = map_batches(celled.where("is_query"), visits, "block int, id long, vector array<double>, cells array<int>")
    queries = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(max(1, groups))).cast("int"))

    def compare(entries: pa.Table, queries: pa.Table) -> pa.Table:
        if not (len(entries) and len(queries)):
            return pa.table({"query_id": pa.array([], pa.int64()), "found": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _best(entries, queries, count, index.cells)

    by_block = entries.groupBy("block", "group").cogroup(queries.groupBy("block", "group"))
    best = by_block.applyInArrow(compare, "query_id long, found long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "found"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.col("found").alias(key), "score")
