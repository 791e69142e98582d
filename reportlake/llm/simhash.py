"""SimHash near-duplicates found with a Gray-order hierarchical index.

A text's fingerprint has a bit set where over half of its shingles' hashes
have it set. Two fingerprints within ``d`` bits agree wholly on at least two
of ``d + 2`` slices of their bits, so each fingerprint goes to one group for
every two slices. Within its group it is placed by Gray rank, which puts
fingerprints of few differences side by side. Neighbours form nodes, nodes form
upper nodes, and the bits that all members share are stored once, in the
uppermost node where that holds. A search adds up the differences from the top
and leaves out a whole node as soon as they exceed ``d``, or when the node
already belongs to the searcher's own component. No pairs are emitted: each
fingerprint is linked to one representative of its component in the group.

Odd rows: a NULL text, like one without words, has fingerprint zero. Rows
that repeat an id or a text each keep a row of their own; a component of rows
without ids has a NULL component id. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.llm.storage import stored
from reportlake.operators.graph import connected_components

BITS = 64
HASH_SEED = 42
FANOUT = 8
# Rows of complete groups indexed together, and comparisons made at once.
CHUNK_ROWS = 200_000
BLOCK_COMPARISONS = 4_000_000


def text_fingerprint(text: str | None, shingle: int) -> int:
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())], dtype=">u8"
    )
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65536):
        block = np.unpackbits(hashes[i : i + 65536].view(np.uint8)).reshape(-1, BITS)
        ones += block.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit fingerprint of a text column, as a signed long."""

    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_fingerprint(v.as_py(), shingle) for v in batch], pa.int64())

    return compute(text.cast("string"))


def gray_rank(bits: Column) -> Column:
    """The place of a bit pattern in the reflected Gray sequence."""
    for step in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, step))
    return bits


def _slices(max_distance: int) -> list[int]:
    """Masks of every two of ``max_distance + 2`` slices, as signed longs."""
    cuts = np.linspace(0, BITS, max_distance + 3).astype(int).tolist()
    slices = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(slices, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, in one array."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class GrayIndex:
    """The tree over groups of fingerprints that are sorted by group and Gray
    rank. ``group`` numbers the groups from 0 without gaps."""

    def __init__(self, prints: np.ndarray, group: np.ndarray):
        self.prints, self.group = prints, group
        full = np.uint64(2**BITS - 1)
        n_groups = int(group[-1]) + 1
        pattern, mask = prints, np.full(len(prints), full)
        every, some, of, bounds = prints, prints, group, np.arange(len(prints) + 1)
        # Levels from the leaves up: pattern, own mask, first child, children, bounds of the leaves.
        self.levels = [[pattern, mask, None, None, bounds]]
        while len(self.levels) == 1 or len(of) > n_groups:
            first = np.searchsorted(of, np.arange(n_groups))
            starts = np.flatnonzero((np.arange(len(of)) - first[of]) % FANOUT == 0)
            sizes = np.diff(np.append(starts, len(of)))
            every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
            shared = ~(every ^ some)
            # What the upper node holds, its children need not hold again.
            self.levels[-1][1] = self.levels[-1][1] & ~np.repeat(shared, sizes)
            of, bounds = of[starts], np.append(bounds[starts], len(prints))
            self.levels.append([every, shared, starts, sizes, bounds])
        self.levels.reverse()

    def near(self, who: np.ndarray, label: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (searcher, found) within the distance whose labels differ."""
        node, found = self.group[who], np.zeros(len(who), np.int64)
        for depth, (pattern, mask, starts, sizes, bounds) in enumerate(self.levels):
            found = found + np.bitwise_count((self.prints[who] ^ pattern[node]) & mask[node])
            low = np.minimum.reduceat(label, bounds[:-1])
            high = np.maximum.reduceat(label, bounds[:-1])
            same = (low[node] == label[who]) & (high[node] == label[who])
            keep = (found <= distance) & ~same
            who, node, found = who[keep], node[keep], found[keep]
            if starts is not None:
                count = sizes[node]
                who, found = np.repeat(who, count), np.repeat(found, count)
                node = _spread(starts[node], count)
        return who, node


def component_links(prints: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, representative) that connect exactly what pairs
    within ``distance`` connect inside each group."""
    index = GrayIndex(prints, group)
    label = np.arange(len(prints))
    work = np.cumsum(np.bincount(group)[group])
    cuts = np.flatnonzero(np.diff(work // BLOCK_COMPARISONS)) + 1
    for who in np.split(np.arange(len(prints)), cuts):
        a, b = index.near(who, label, distance)
        if not len(a):
            continue
        parent = np.arange(len(prints))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for pair in np.unique(np.stack([label[a], label[b]], axis=1), axis=0).tolist():
            x, y = root(pair[0]), root(pair[1])
            parent[max(x, y)] = min(x, y)
        while not np.array_equal(parent, up := parent[parent]):
            parent = up
        label = parent[label]
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[linked], prints[label[linked]]


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``u``, ``v``) between distinct fingerprints (column
    ``fingerprint``) whose components are those of all pairs within
    ``max_distance`` bits."""
    slices = F.array(
        *[
            F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(_slices(max_distance))
        ]
    )
    placed = (
        prints.select("fingerprint", F.explode(slices).alias("s"))
        .select("s.part", "s.bits", "fingerprint")
        .repartition("part", "bits")
        .sortWithinPartitions("part", "bits", gray_rank(F.col("fingerprint")))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.append(True, np.any(rows[1:, :2] != rows[:-1, :2], axis=1))
            group = np.cumsum(new) - 1
            rows = rows[(np.bincount(group) > 1)[group]]
            u = v = np.array([], np.int64)
            if len(rows):
                new = np.append(True, np.any(rows[1:, :2] != rows[:-1, :2], axis=1))
                pairs = component_links(rows[:, 2].astype(np.uint64), np.cumsum(new) - 1, max_distance)
                u, v = (p.astype(np.int64) for p in pairs)
            return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1))
            if sum(map(len, held)) >= CHUNK_ROWS:
                rows = np.concatenate(held)
                last = rows[:, :2] == rows[-1, :2]
                cut = len(rows) - int(np.argmin(np.append(last.all(axis=1)[::-1], False)))
                held = [rows[cut:]]
                if cut:
                    yield links(rows[:cut])
        if held and len(rows := np.concatenate(held)):
            yield links(rows)

    return placed.mapInArrow(link, "u long, v long")


def _rooted(docs: DataFrame, shingle: int, max_distance: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``key`` and ``mark`` (hashes that tell rows of other id or text
    apart), ``fingerprint`` and ``root``, a fingerprint that names the component."""
    text = docs[text_col].cast("string")
    prints = stored(
        docs.select(
            docs[id_col].alias("id"),
            F.xxhash64(docs[id_col], text).alias("key"),
            F.xxhash64(text).alias("mark"),
            fingerprint(text, shingle).alias("fingerprint"),
        ),
        "fingerprints",
    )
    links = near_links(prints.select("fingerprint").distinct(), max_distance)
    roots = connected_components(links).select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    return prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_components(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, ``fingerprint``, ``component_id``) of every row: fingerprints link
    at ``max_distance`` differing bits or fewer, and a component is named by
    the smallest id that links can reach."""
    rooted = _rooted(docs, shingle, max_distance, id_col, text_col)
    named = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    return rooted.join(named, "root").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with one row of each component: that of the
    smallest id; a row without id stays only where no other has one."""
    rooted = _rooted(docs, shingle, max_distance, id_col, text_col)
    first = F.min(F.struct(F.col("id").isNull(), "id", "mark", "key")).alias("first")
    chosen = rooted.groupBy("root").agg(first).select("first.key", "first.mark").distinct()
    text = docs[text_col].cast("string")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(docs[id_col], text).alias("key"), F.xxhash64(text).alias("mark"))
    # Rows that are equal in id and text are one document.
    return rows.join(chosen, ["key", "mark"]).dropDuplicates(["key", "mark"]).select("row.*")
