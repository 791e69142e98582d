"""Passages that repeat anywhere in a corpus, found with suffix arrays.

A passage of ``length`` bytes that occurs twice is a common prefix of two
suffixes. Suffixes are sorted in many tasks: each start of a passage goes with
its anchor, the least hash among the passage's short substrings, so equal
passages always meet. Neighbouring starts share their anchor and travel as one
piece of text. Pieces whose anchor occurs once hold nothing repeated. Where all
pieces of an anchor are equal, all of them repeat. Only the rest is sorted:
stack-scanning the sorted suffixes with their common prefixes walks the tree of
prefix intervals, and an interval whose suffixes are preceded by different
bytes is a maximal repeat, with all of its occurrences.

Either every copy of a passage goes, or all but the first: that of the least id,
and in one text the leftmost. Later copies go whole, even where text around them
is repeated for the first time, so every byte cut still stands in an earlier place.

Odd rows: a NULL text is empty. Rows that repeat an id or a text count as
documents of their own, so repeated rows of ``length`` bytes or more repeat
each other. Texts shorter than that are kept whole. Rows that repeat both id
and text are cut alike, so where first copies stay, each of them has its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.llm.storage import stored

# Bytes of the substrings that anchors are chosen from.
ANCHOR_BYTES = 40
HASH_SEED = 11
# Text looked at together, when choosing anchors and when sorting suffixes.
BLOCK_BYTES = 1 << 18
SORT_BYTES = 1 << 18
FIRST_SIGNS = 7
POSITION_BITS = 20


class AnchorFinder:
    """Cuts texts into pieces of neighbouring passage starts that share their
    anchor."""

    def __init__(self, length: int):
        self.length = length
        rng = np.random.default_rng(HASH_SEED)
        self.values = rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        # A rolling hash: weights are the powers of an odd factor, or of its inverse modulo 2^64.
        factor = int(rng.integers(2**60, 2**62)) * 8 + 5
        size = BLOCK_BYTES + 2 * length + 1
        self.down = self._powers(pow(factor, -1, 2**64), size)
        self.up = self._powers(factor % 2**64, size)

    @staticmethod
    def _powers(factor: int, n: int) -> np.ndarray:
        powers = np.full(n, np.uint64(factor))
        powers[0] = 1
        return np.multiply.accumulate(powers)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """A hash of the substring at every position."""
        sums = np.append(np.uint64(0), np.cumsum(self.values[data] * self.down[: len(data)], dtype=np.uint64))
        h = (sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * self.up[: len(data) - ANCHOR_BYTES + 1]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))

    def pieces(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, number of starts, anchor) of the pieces of texts that stand
        one after another in ``data`` and end at ``ends``."""
        if len(data) < self.length:
            return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
        h = self.hashes(data)
        low = np.uint64(2**POSITION_BITS - 1)
        # The position in the lower bits tells equal hashes apart, leftmost first.
        least = (h & ~low) | np.arange(len(h), dtype=np.uint64)
        width, reach = self.length - ANCHOR_BYTES + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[: reach - width], least[width - reach :])
        at = np.arange(len(least))
        text = np.searchsorted(ends, at, side="right")
        inside = at + self.length <= ends[text]
        new = np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (text[1:] != text[:-1]))
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(least)))
        keep = inside[starts]
        starts = starts[keep]
        return starts, sizes[keep], h[(least[starts] & low).astype(np.int64)]


def _text_blocks(texts: Iterable[bytes], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in blocks of limited size, as (row, offset, part). A long text is
    cut so that every passage lies within one part."""
    rows: list[int] = []
    offsets: list[int] = []
    parts: list[bytes] = []
    held = 0
    for row, text in enumerate(texts):
        for offset in range(0, max(len(text) - length + 1, 0), BLOCK_BYTES):
            part = text[offset : offset + BLOCK_BYTES + length - 1]
            if held + len(part) > BLOCK_BYTES + length and parts:
                yield rows, offsets, parts
                rows, offsets, parts, held = [], [], [], 0
            rows.append(row)
            offsets.append(offset)
            parts.append(part)
            held += len(part)
    if parts:
        yield rows, offsets, parts


def text_pieces(docs: DataFrame, length: int) -> DataFrame:
    """The pieces (``anchor``, ``content`` hash, ``start``, ``size`` in starts)
    of documents (``id``, ``mark``, ``text``), each with its id and mark."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        finder, digest = AnchorFinder(length), xxhash.xxh3_64_intdigest
        for batch in batches:
            texts = ((t.as_py() or "").encode("utf-8", "replace") for t in batch.column("text"))
            for rows, offsets, parts in _text_blocks(texts, length):
                joined = b"".join(parts)
                ends = np.cumsum([len(p) for p in parts])
                starts, sizes, anchors = finder.pieces(np.frombuffer(joined, np.uint8), ends)
                part = np.searchsorted(ends, starts, side="right")
                stops = (starts + sizes + length - 1).tolist()
                contents = [digest(joined[a:b]) for a, b in zip(starts.tolist(), stops)]
                row = pa.array(np.array(rows, np.int64)[part])
                first = starts - np.append(0, ends[:-1])[part] + np.array(offsets, np.int64)[part]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(row), batch.column("mark").take(row),
                        pa.array(anchors.view(np.int64)), pa.array(np.array(contents, np.uint64).view(np.int64)),
                        pa.array(first.astype(np.int32)), pa.array(sizes.astype(np.int32)),
                    ],
                    names=["id", "mark", "anchor", "content", "start", "size"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {kind}, mark long, anchor long, content long, start int, size int")


class SuffixArray:
    """The suffixes of several pieces of text in order. A piece's end differs
    from every other sign, so no common prefix runs past an end."""

    def __init__(self, pieces: list[bytes], length: int):
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.ends = np.cumsum(sizes + 1) - 1
        self.piece = np.repeat(np.arange(len(pieces)), sizes + 1)
        self.offset = np.arange(len(self.piece)) - np.append(0, self.ends[:-1] + 1)[self.piece]
        inside = np.ones(len(self.piece), bool)
        inside[self.ends] = False
        self.signs = np.zeros(len(self.piece), np.int64)
        self.signs[inside] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64) + 1
        # Seven signs of nine bits make the first key.
        padded = np.append(self.signs, np.zeros(FIRST_SIGNS, np.int64))
        key = np.zeros(len(self.signs), np.int64)
        for i in range(FIRST_SIGNS):
            key = key << 9 | padded[i : i + len(key)]
        order = np.argsort(key)
        sorted_key = key[order]
        # new: no common prefix of the present width with the suffix before.
        short = (self.ends[self.piece] - np.arange(len(self.piece)) < FIRST_SIGNS)[order]
        new = np.append(True, sorted_key[1:] != sorted_key[:-1]) | short | np.append(False, short[:-1])
        places = np.arange(len(order))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.maximum.accumulate(np.where(new, places, 0))
        width, self.ranks, near = FIRST_SIGNS, [(FIRST_SIGNS, rank)], ~new
        # The compared width doubles; only suffixes that still tie are sorted again.
        while len(tied := np.flatnonzero(~new | np.append(~new[1:], False))):
            at = order[tied]
            key = rank[at] << 32 | rank[at + width]
            by_key = np.argsort(key)
            key, at = key[by_key], at[by_key]
            order[tied] = at
            new[tied] = np.append(True, key[1:] != key[:-1])
            rank = rank.copy()
            rank[at] = np.maximum.accumulate(np.where(new[tied], tied, 0))
            width *= 2
            self.ranks.append((width, rank))
            if width <= length:
                near = ~new
        # Only suffixes that share a passage with a neighbour matter.
        pairs = np.flatnonzero(near)
        prefix = np.zeros(len(order), np.int64)
        prefix[pairs] = self.common_prefix(order[pairs - 1], order[pairs])
        keep = (prefix >= length) | np.append(prefix[1:] >= length, False)
        self.order, self.prefix = order[keep], prefix[keep]

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.zeros(len(a), np.int64)
        for width, rank in reversed(self.ranks):
            total += width * (rank[a + total] == rank[b + total])
        open_ = np.ones(len(a), bool)
        for _ in range(FIRST_SIGNS - 1):
            sign = self.signs[a + total]
            open_ &= (sign == self.signs[b + total]) & (sign > 0)
            total += open_
        return total

    def maximal_repeats(self, length: int, keep_first: bool = False) -> Iterator[tuple[int, list[int]]]:
        """(common length, suffixes) of the prefix intervals of ``length`` or
        more whose suffixes are preceded by different signs. A suffix is listed
        with the longest such repeat that it starts; with ``keep_first``, the
        first of an interval is listed again with the shorter ones around it."""
        before = np.where(self.offset[self.order] == 0, -1 - self.order, self.signs[self.order - 1])
        starts = np.flatnonzero(self.prefix < length)
        sizes = np.diff(np.append(starts, len(self.order)))
        if not len(starts):
            return
        # Where all suffixes of a top interval follow the same sign, no part of it is maximal.
        varied = np.minimum.reduceat(before, starts) != np.maximum.reduceat(before, starts)
        for start, size in zip(starts[varied].tolist(), sizes[varied].tolist()):
            part = slice(start, start + size)
            yield from prefix_intervals(
                self.order[part].tolist(), self.prefix[part].tolist(), before[part].tolist(), keep_first
            )


VARIED = None


def prefix_intervals(
    suffixes: list[int], prefix: list[int], before: list[int], keep_first: bool = False
) -> Iterator[tuple[int, list[int]]]:
    """Stack-scan of suffixes that all share a prefix: yields the intervals
    that can't be extended to the left, inner ones first."""
    stack: list[list] = []  # [common length, sign before or VARIED, suffixes not yet listed]

    def join(upper: list, lower: list) -> None:
        if upper[1] is not VARIED and upper[1] != lower[1]:
            upper[1] = VARIED
        upper[2] += lower[2]

    for i, suffix in enumerate(suffixes):
        shared = prefix[i + 1] if i + 1 < len(suffixes) else 0
        node = [0, before[i], [suffix]]
        while stack and stack[-1][0] > shared:
            upper = stack.pop()
            join(upper, node)
            if upper[1] is VARIED and upper[2]:
                yield upper[0], upper[2]
                upper[2] = [min(upper[2])] if keep_first else []
            node = upper
        if shared:
            if stack and stack[-1][0] == shared:
                join(stack[-1], node)
            else:
                stack.append([shared, node[1], node[2]])


def repeated_parts(pieces: DataFrame, length: int, keep_first: bool = False) -> DataFrame:
    """What pieces (``anchor``, ``content``, ``bytes``) share with others of
    their anchor: ``content``, ``anchor``, ``from`` and ``size`` in bytes. With
    ``keep_first``, ``first`` tells the parts that no piece before (by ``id``,
    ``mark`` and ``start``) shares in the same length."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size = 0

        def found(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            array = SuffixArray([r[2] for r in rows], length)
            groups = list(array.maximal_repeats(length, keep_first))
            at = np.array([s for _, group in groups for s in group], np.int64)
            sizes = np.repeat(np.array([n for n, _ in groups], np.int64), [len(g) for _, g in groups])
            piece = array.piece[at]
            anchor, content = (np.array([r[k] for r in rows], np.int64) for k in (0, 1))
            columns = {
                "anchor": pa.array(anchor[piece]), "content": pa.array(content[piece]),
                "from": pa.array(array.offset[at].astype(np.int32)), "size": pa.array(sizes.astype(np.int32)),
            }
            if keep_first:
                # Suffixes are numbered in the order of the pieces.
                least = np.repeat(np.array([min(g) for _, g in groups], np.int64), [len(g) for _, g in groups])
                columns["first"] = pa.array(at == least)
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORT_BYTES and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield found(held)

    place = ["id", "mark", "start"] if keep_first else []
    ordered = pieces.select("anchor", "content", "bytes", *place).repartition("anchor").sortWithinPartitions("anchor", *place)
    return ordered.select("anchor", "content", "bytes").mapInArrow(
        search, "anchor long, content long, from int, size int" + ", first boolean" * keep_first
    )


def _without(text: Column, spans: Column) -> Column:
    """A text with its spans (``from``, ``size``, in bytes) cut out: the bytes kept,
    and how many bytes and how many separate runs went."""

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            data = (text.as_py() or "").encode("utf-8", "replace")
            kept, end, runs = [], 0, 0
            if found.is_valid:
                own = found.values
                start, size = (own.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                order = np.argsort(start, kind="stable")
                for a, b in zip(start[order].tolist(), (start + size)[order].tolist()):
                    if a > end or not runs:
                        kept.append(data[end:a])
                        runs += 1
                    end = max(end, b)
            kept.append(data[end:])
            rest = b"".join(kept)
            out.append((rest, len(data), len(data) - len(rest), runs))
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 4, kinds)]
        return pa.StructArray.from_arrays(columns, ["kept", "n_bytes", "n_removed", "n_spans"])

    return cut(text, spans)


def cut_repeats(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", keep_first: bool = False
) -> DataFrame:
    """Every row of ``docs`` as the struct ``row`` with the struct ``cut``:
    ``kept`` (its UTF-8 bytes without those covered by a passage of ``length``
    bytes that also starts elsewhere), ``n_bytes``, ``n_removed`` and
    ``n_spans``, the number of separate runs removed. With ``keep_first`` only
    later copies of such passages go."""
    texts = docs.select(
        docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("mark"), docs[text_col].cast("string").alias("text")
    )
    pieces = text_pieces(texts, length)
    # Stored, so that the join below can split anchors that very many pieces share.
    anchors = stored(
        pieces.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
        .where("n > 1")
        .select("anchor", "mixed"),
        "shared-anchors",
    )
    shared = stored(pieces.join(anchors, "anchor"), "shared-pieces")
    # Of equal pieces one is sorted for all.
    kinds = (
        (shared if keep_first else shared.where("mixed"))
        .groupBy("anchor", "content")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct("id", "mark", "start", "size")).alias("p"),
            *([F.max("mixed").alias("mixed")] if keep_first else []),
        )
    )
    single = (kinds.where("mixed") if keep_first else kinds).select("anchor", "content", "p.*")
    bytes_ = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size") + length - 1)
    same_row = single["id"].eqNullSafe(texts["id"]) & (single["mark"] == texts["mark"])
    parts = texts.join(single, same_row).select(
        "anchor", "content", bytes_.alias("bytes"), single["id"], single["mark"], "start"
    )
    whole = ["id", "mark", F.col("start").alias("from"), (F.col("size") + length - 1).alias("size")]
    part = ["id", "mark", (F.col("start") + F.col("from")).alias("from"), "size"]
    if keep_first:
        is_first = F.struct("id", "mark", "start", "size").eqNullSafe(F.col("p")).alias("first")
        alike = shared.join(kinds.where("n > 1").select("anchor", "content", "p"), ["anchor", "content"])
        partly = single.drop("size").join(repeated_parts(parts, length, keep_first), ["anchor", "content"])
        found = alike.select(*whole, is_first).unionByName(partly.select(*part, "first")).where("NOT first")
    else:
        alike = shared.where("mixed").join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"])
        partly = shared.where("mixed").drop("size").join(repeated_parts(parts, length), ["anchor", "content"])
        found = shared.where("NOT mixed").select(*whole).unionByName(alike.select(*whole)).unionByName(partly.select(*part))
    spans = found.groupBy("id", "mark").agg(F.collect_set(F.struct("from", "size")).alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("mark"))
    same = rows["id"].eqNullSafe(spans["id"]) & (rows["mark"] == spans["mark"])
    cut = _without(F.col("row")[text_col].cast("string"), spans["spans"])
    return rows.join(spans, same, "left").select("row", cut.alias("cut"))
