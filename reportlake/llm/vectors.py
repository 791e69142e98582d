"""Nearest neighbours by inner product from randomly rotated one-bit codes.

Every vector is turned by one seeded random rotation and kept as one bit per
dimension, with its length and the cosine between the turned vector and its
bits. From these an inner product is estimated together with a bound on the
error. Only vectors whose upper bound reaches the query's current k-th best
exact score are scored exactly, on the original vectors.

Queries are dealt into groups and vectors into parts, and every group meets
every part in a task of its own. A task holds one group of queries and the k best of
each; the vectors of its part pass by in batches. What it holds therefore does not
grow with the table.

Odd rows: vectors that are NULL, empty, zero or hold a NULL or non-finite
component take no part. Of rows that share an id the greatest vector takes
part, rows without an id take none, and vectors of different lengths are never
compared. With fewer than k candidates all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROTATION_SEED = 5
# Standard deviations of the estimate that the error bound covers.
BOUND = 2.5
# Rows of a group of queries and of a part of the vectors.
QUERY_GROUP = 8192
VECTOR_PART = 32768
# Queries and vectors looked at together, and components of pairs of them.
QUERY_RUN = 256
VECTOR_RUN = 10_000
EXACT_VALUES = 4_000_000
# Where more than this share of the pairs is left, one product of all is quicker than pair by pair.
MANY = 0.02


def rotation(size: int) -> np.ndarray:
    normal = np.random.default_rng(ROTATION_SEED).standard_normal((size, size))
    return np.linalg.qr(normal)[0]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and cosines of the turned vectors with their
    signs, which correct the estimates."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ turn
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def bound_factors(codes: np.ndarray, lengths: np.ndarray, cosines: np.ndarray, size: int) -> np.ndarray:
    """The codes as columns whose product with a turned query, followed by its length,
    is the estimated inner product plus the bound on its error."""
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    spread = lengths * np.sqrt(np.maximum(1 - cosines**2, 0)) / cosines / np.sqrt(max(size - 1, 1))
    scaled = signs * (lengths / cosines / np.sqrt(size)).astype(np.float32)[:, None]
    return np.column_stack([scaled, (BOUND * spread + 1e-6 * lengths).astype(np.float32)]).T


def exact(queries: np.ndarray, vectors: np.ndarray, q: np.ndarray, v: np.ndarray) -> np.ndarray:
    step = max(1, EXACT_VALUES // vectors.shape[1])
    parts = [(queries[q[i : i + step]] * vectors[v[i : i + step]]).sum(axis=1) for i in range(0, len(q), step)]
    return np.concatenate([*parts, np.empty(0)])


def keep_best(k: int, q: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, ...]:
    """The k best (score, then smaller id) of each query, sorted by query."""
    order = np.lexsort((ids, -scores, q))
    q, ids, scores = q[order], ids[order], scores[order]
    first = np.searchsorted(q, q)
    keep = np.arange(len(q)) - first < k
    return q[keep], ids[keep], scores[keep]


class QueryGroup:
    """Queries of one length, and the k best neighbours of each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k, self.turn = ids, vectors, k, rotation(vectors.shape[1])
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.turned = np.column_stack([vectors @ self.turn, self.lengths]).astype(np.float32)
        # (position in the run, id, score) for each run of queries.
        nothing = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        self.best = {start: nothing for start in range(0, len(ids), QUERY_RUN)}

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Merge the neighbours among these vectors into the best."""
        codes, lengths, cosines = encode(vectors, self.turn)
        factors = bound_factors(codes, lengths, cosines, vectors.shape[1])
        for start, best in self.best.items():
            run = slice(start, start + QUERY_RUN)
            q, v = self._likely(run, best, ids, vectors, self.turned[run] @ factors, lengths.max())
            found = (q, ids[v], exact(self.vectors[run], vectors, q, v))
            self.best[start] = keep_best(self.k, *(np.concatenate(x) for x in zip(best, found)))

    def _likely(self, run: slice, best, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, longest: float):
        """The pairs whose bound reaches the k-th best score of the query."""
        queries, k = self.vectors[run], self.k
        _, own_q, own_v = np.intersect1d(self.ids[run], ids, return_indices=True)
        bounds[own_q, own_v] = -np.inf
        floor = np.full(len(queries), -np.inf)
        counts = np.bincount(best[0], minlength=len(queries))
        full = counts == k
        floor[full] = best[2][np.cumsum(counts)[full] - 1]
        if not full.all() and len(ids) > k:
            # The k vectors of highest bound give a first floor.
            top = np.argpartition(-bounds, k - 1, axis=1)[:, :k]
            scores = exact(queries, vectors, np.repeat(np.arange(len(queries)), k), top.ravel()).reshape(-1, k)
            floor = np.maximum(floor, scores.min(axis=1))
            np.put_along_axis(bounds, top, np.inf, axis=1)
        likely = bounds >= floor[:, None]
        likely[own_q, own_v] = False
        if np.count_nonzero(likely) > MANY * likely.size:
            rounding = 1e-9 * longest * self.lengths[run]
            likely &= queries @ vectors.T >= (floor - rounding)[:, None]
        return np.nonzero(likely)

    def found(self) -> Iterator[pa.RecordBatch]:
        for start, (q, ids, scores) in self.best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.ids[start + q]), pa.array(ids), pa.array(scores)], names=["query_id", "id", "score"]
            )


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ids and vectors of a batch (``id``, ``vector``) for each length of vectors."""
    lists, ids = batch.column("vector"), batch.column("id").to_numpy(zero_copy_only=False)
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        for part in np.split(rows, range(VECTOR_RUN, len(rows), VECTOR_RUN)):
            yield int(n), ids[part], values[starts[part][:, None] + np.arange(n)]


def _cells(is_query: str, groups: int, parts: int) -> Column:
    """Where a row goes: as a vector to its part for every group of queries, and as
    a query to its group for every part."""
    part, group = F.pmod(F.xxhash64("id"), F.lit(parts)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups))

    def places(n: int, cell, asks: bool) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.struct(cell(i).cast("int").alias("cell"), F.lit(asks).alias("asks"))
        )

    vector = places(groups, lambda i: i * parts + part, False)
    return F.when(F.expr(is_query), F.concat(vector, places(parts, lambda i: group * parts + i, True))).otherwise(vector)


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(``query_id``, ``rank`` from 1, id, ``score``): the k vectors of largest
    inner product for every row that meets the SQL condition ``is_query`` on
    its id column, which is called ``id`` there; its own row is left out."""
    usable = (
        vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("vector"))
        .where("id IS NOT NULL")
        .where("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
        .where("exists(vector, x -> x <> 0)")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    n_vectors, n_queries = usable.agg(F.count(F.lit(1)), F.count(F.when(F.expr(is_query), 1))).first()
    groups, parts = -(-n_queries // QUERY_GROUP) or 1, -(-n_vectors // VECTOR_PART) or 1
    placed = usable.select("id", "vector", F.explode(_cells(is_query, groups, parts)).alias("at")).select("id", "vector", "at.*")
    # A task has one cell, its queries first.
    cells = placed.repartitionById(groups * parts, "cell").sortWithinPartitions(F.desc("asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        met: dict[int, QueryGroup] = {}
        for batch in batches:
            asks = batch.column("asks")
            for n, ids, data in _by_length(batch.filter(asks)):
                asked.setdefault(n, []).append((ids, data))
            for n, ids, data in _by_length(batch.filter(pc.invert(asks))):
                if n in asked:
                    met[n] = QueryGroup(*(np.concatenate(x) for x in zip(*asked.pop(n))), k)
                if n in met:
                    met[n].meet(ids, data)
        for group in met.values():
            yield from group.found()

    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        cells.select("id", "vector", "asks").mapInArrow(search, "query_id long, id long, score double")
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
