"""Harmonic packing of tokenized documents into fixed-length sequences.

Lengths fall into reciprocal-capacity classes: class ``k`` holds pieces of
``capacity // k`` tokens, and a sequence of that class always takes the same
number of them. A document is cut into the longest class lengths that fit, so
pieces fill their places exactly and padding is left only where ``capacity``
is no multiple of the piece length. Each task fills its own sequences, so
nothing is shuffled; what is left in half-filled sequences at the end of a
task is packed first-fit by falling length.

Odd rows: a NULL or empty text is a document of the end token alone. Rows
that repeat an id are packed each on its own, a NULL id is kept as NULL, other
columns are ignored, and an empty table gives no pieces.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# How the byte-pair vocabulary splits text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
END_OF_TEXT = "<|endoftext|>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a file of base64 tokens and ids."""
    with open(path, "rb") as f:
        return {base64.b64decode(t): int(i) for t, i in map(bytes.split, f)}


def cut_lengths(n: int, capacity: int) -> list[int]:
    """The class lengths that ``n`` tokens are cut into, longest first."""
    pieces = [capacity] * (n // capacity)
    n %= capacity
    while n:
        pieces.append(capacity // (capacity // (n + 1) + 1))
        n -= pieces[-1]
    return pieces


def _first_fit(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """Pieces (whose second field is their length) packed by falling length."""
    bins: list[list[tuple]] = []
    room: list[int] = []
    for piece in sorted(pieces, key=lambda p: -p[1]):
        at = next((i for i, free in enumerate(room) if free >= piece[1]), len(bins))
        if at == len(bins):
            bins.append([])
            room.append(capacity)
        bins[at].append(piece)
        room[at] -= piece[1]
    return bins


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: the id column, ``start`` (tokens of the document
    before the piece), ``length``, ``token_ids`` (little-endian unsigned
    32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in it.

    Every document is followed by ``end_id``. ``rank_file`` holds the
    vocabulary as base64 tokens with their ids.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    docs = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema["id"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("token_ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    names = schema.names

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        import tiktoken

        special = {END_OF_TEXT: len(ranks.value)}
        encoding = tiktoken.Encoding(
            "corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks.value, special_tokens=special
        )
        next_sequence = TaskContext.get().partitionId() << 33
        open_bins: dict[int, list[tuple]] = defaultdict(list)
        done: list[list] = [[] for _ in range(6)]
        id_type = None

        def close(pieces: list[tuple]) -> None:
            nonlocal next_sequence
            offset = 0
            for piece in pieces:
                for column, value in zip(done, (*piece, next_sequence)):
                    column.append(value)
                offsets.append(offset)
                offset += piece[1]
            next_sequence += 1

        def flush() -> pa.RecordBatch:
            start, length, ids, total, doc, sequence = done
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array(doc, id_type), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()), pa.array(total, pa.int64()),
                    pa.array(sequence, pa.int64()), pa.array(offsets, pa.int64()),
                ],
                names=names,
            )
            for column in (*done, offsets):
                column.clear()
            return out

        offsets: list[int] = []
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            id_type = batch.schema.field("id").type
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                ids = np.concatenate([ids, end]).astype("<u4")
                start = 0
                for length in cut_lengths(len(ids), capacity):
                    piece = (start, length, ids[start : start + length].tobytes(), len(ids), doc)
                    waiting = open_bins[length]
                    waiting.append(piece)
                    if len(waiting) == capacity // length:
                        close(waiting)
                        waiting.clear()
                    start += length
                if len(offsets) >= 20_000:
                    yield flush()
        rest = [piece for pieces in open_bins.values() for piece in pieces]
        for pieces in _first_fit(rest, capacity):
            close(pieces)
        if offsets:
            yield flush()

    return docs.mapInArrow(pack, schema)
