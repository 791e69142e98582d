"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark texts are lower-cased and split into words; every run of
``window`` consecutive words is a pattern, and so is a whole shorter text. The
automaton over all patterns scans each document's normalised words once.
Matches are mapped back to words and to character spans of the original text.

Odd rows: a NULL text has no words, in documents and in the benchmark.
Repeated benchmark rows and passages shared by several items report every
item; an empty benchmark hits nothing. Each document row is scanned on its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# Benchmark bytes in one automaton. A larger benchmark is scanned for in
# several automata, built in turn for each batch of documents.
BLOCK_BYTES = 8_000_000
# Bytes of word characters (digits, letters, all beyond ASCII) with capital
# letters made small; any other byte becomes a space.
NORMAL = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


def _automaton(items: list[tuple[str, str]], window: int):
    """An automaton whose matches give a pattern's length in characters, its
    number of words and the items it comes from."""
    import ahocorasick

    sources: dict[bytes, set[str]] = defaultdict(set)
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            sources[b" ".join(words[i : i + window])].add(item)
    automaton = ahocorasick.Automaton()
    for pattern, ids in sources.items():
        # One character per byte, so that positions count bytes.
        key = f" {pattern.decode('latin-1')} "
        automaton.add_word(key, (len(key), pattern.count(b" ") + 1, tuple(ids)))
    automaton.make_automaton()
    return automaton if len(automaton) else None


class _Scan:
    """The hit words and items of one text, gathered over the automata."""

    def __init__(self, text: str | None):
        self.raw = (text or "").encode("utf-8", "replace")
        self.plain = self.raw.translate(NORMAL)
        words = self.plain.split()
        self.n_words = len(words)
        self.joined = f" {b' '.join(words).decode('latin-1')} "
        self.edges: np.ndarray | None = None
        self.items: set[str] = set()
        self.gaps: np.ndarray | None = None

    def search(self, automaton) -> None:
        for end, (length, n, items) in automaton.iter(self.joined):
            if self.edges is None:
                self.edges = np.zeros(self.n_words + 1, np.int64)
                self.gaps = np.flatnonzero(np.frombuffer(self.joined.encode("latin-1"), np.uint8) == 32)
            first = np.searchsorted(self.gaps, end - length + 1)
            self.edges[first] += 1
            self.edges[first + n] -= 1
            self.items.update(items)

    def result(self) -> dict:
        if self.edges is None:
            return {"n_words": self.n_words, "n_hit": 0, "items": [], "spans": []}
        hit = np.cumsum(self.edges[:-1]) > 0
        turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        inside = np.concatenate([[False], np.frombuffer(self.plain, np.uint8) != 32, [False]])
        bounds = np.flatnonzero(np.diff(inside.astype(np.int8)))
        # Characters before each byte: every byte but those that continue one.
        before = np.concatenate([[0], np.cumsum((np.frombuffer(self.raw, np.uint8) & 0xC0) != 0x80)])
        spans = [
            {"start": int(before[bounds[2 * a]]), "end": int(before[bounds[2 * b - 1]])}
            for a, b in zip(turns[::2], turns[1::2])
        ]
        return {
            "n_words": self.n_words, "n_hit": int(hit.sum()), "items": sorted(self.items), "spans": spans,
        }


RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"
_ARROW = pa.struct(
    [
        ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def benchmark_hits(
    benchmark: DataFrame,
    text: Column,
    window: int = WINDOW_WORDS,
    item_col: str = "item_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """What a text column shares with the benchmark, as a struct: ``n_words``,
    ``n_hit`` (words inside a shared passage), ``items`` (sorted ids) and
    ``spans`` (characters of the original text, end excluded)."""
    items = benchmark.select(
        F.coalesce(benchmark[item_col].cast("string"), F.lit("null")).alias("item"),
        benchmark[text_col].alias("text"),
    ).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    context = benchmark.sparkSession.sparkContext
    parts = [
        context.broadcast([tuple(r) for r in items.where(F.expr(f"pmod(hash(item, text), {n_blocks}) = {k}")).collect()])
        for k in range(n_blocks)
    ]

    @F.arrow_udf(RESULT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        only = _automaton(parts[0].value, window) if len(parts) == 1 else None
        for batch in batches:
            if len(parts) == 1:
                out = []
                for value in batch:
                    found = _Scan(value.as_py())
                    if only is not None:
                        found.search(only)
                    out.append(found.result())
            else:
                scans = [_Scan(value.as_py()) for value in batch]
                for part in parts:
                    automaton = _automaton(part.value, window)
                    for found in scans if automaton is not None else ():
                        found.search(automaton)
                out = [found.result() for found in scans]
            yield pa.array(out, _ARROW)

    return scan.asNondeterministic()(text.cast("string"))
