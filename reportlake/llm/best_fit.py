"""Sum-of-squares packing of whole documents into training sequences.

A document is cut only if it is longer than a sequence. Its place is the open
sequence that keeps the sum of squared counts of open sequences per free length
smallest: many sequences with the same free length can only be filled by many
documents of one length, so the counts are kept low and even. Only where no open
sequence has room, a new one is begun.

Each task packs what it reads, so nothing is shuffled. It takes the documents
of a batch from the longest to the shortest, and keeps only the free length
of its open sequences between batches.

Odd rows: a NULL or empty text is a document of the end token alone. Rows that
repeat an id are packed each on its own, a NULL id is kept as NULL, other columns
are ignored, very long texts are cut into full sequences and one shorter first
piece, and an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reportlake.llm.packing import END_OF_TEXT, WORD_PATTERN, read_ranks


class OpenSequences:
    """The sequences of one task that still have room, by free length."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self.next_id = first_id
        self.by_room: dict[int, list[int]] = {}
        self.counts = np.zeros(capacity + 1, dtype=np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``length`` tokens."""
        # A sequence with room g moves from count N(g) to N(g - length); this is
        # how much that changes the sum of squares. Full ones don't count.
        before = self.counts[length:]
        change = 2 * (self.counts[: len(before)] - before) + 2
        change[0] -= 1
        # A new sequence is opened only where no open one has room.
        open_ones = np.flatnonzero(before)
        if len(open_ones):
            room = length + int(open_ones[change[open_ones].argmin()])
            sequence = self.by_room[room].pop()
            self.counts[room] -= 1
        else:
            room, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = room - length
        if left:
            self.by_room.setdefault(left, []).append(sequence)
            self.counts[left] += 1
        return sequence, self.capacity - room


def piece_starts(n_tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document start: all but the first are full."""
    first = n_tokens % capacity or capacity
    return [0, *range(first, n_tokens, capacity)]


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: the id column, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``token_ids`` (little-endian unsigned
    32-bit ids), ``sequence_id`` and ``offset`` in that sequence.

    Every document is followed by ``end_id``. ``rank_file`` holds the vocabulary as
    base64 tokens with their ids.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    docs = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema["id"].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("token_ids", T.BinaryType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    names = schema.names

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding(
            "corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks.value, special_tokens={END_OF_TEXT: len(ranks.value)}
        )
        sequences = OpenSequences(capacity, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch.column("text")):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                ids = np.concatenate([ids, end]).astype("<u4")
                starts = piece_starts(len(ids), capacity)
                for number, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    pieces.append((stop - start, row, number, start, ids[start:stop].tobytes()))
            pieces.sort(key=lambda p: -p[0])
            placed = [sequences.place(p[0]) for p in pieces]
            length, row, number, start, ids = zip(*pieces) if pieces else [()] * 5
            sequence, offset = zip(*placed) if placed else [()] * 2
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(row, pa.int64())), pa.array(number, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                    pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
                ],
                names=names,
            )

    return docs.mapInArrow(pack, schema)
